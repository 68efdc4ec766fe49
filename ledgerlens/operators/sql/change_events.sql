-- Change-log rows typed into audit events by table and field.
WITH c AS (SELECT DISTINCT * FROM change_log),
t AS (
  SELECT *, CASE
    WHEN upper(trim(table_name)) = 'LFBK' AND upper(trim(field)) IN ('BANKN', 'IBAN') THEN 'supplier_bank'
    WHEN upper(trim(table_name)) = 'LFB1' AND upper(trim(field)) = 'ZAHLS' THEN 'payment_block'
    WHEN upper(trim(table_name)) = 'EKPO' AND upper(trim(field)) = 'NETPR' THEN 'po_price'
    WHEN upper(trim(table_name)) = 'EKPO' AND upper(trim(field)) IN ('MENGE', 'NETWR') THEN 'po_amount'
    WHEN upper(trim(table_name)) = 'BSEG' AND upper(trim(field)) = 'AUGDT' THEN 'clearing_date'
    WHEN upper(trim(table_name)) = 'BSEG' AND upper(trim(field)) IN ('ZTERM', 'ZFBDT') THEN 'payment_terms'
    WHEN upper(trim(table_name)) = 'BSEG' AND upper(trim(field)) = 'ZLSPR' THEN 'item_block'
    WHEN upper(trim(table_name)) = 'LFA1' THEN 'supplier_master' END AS event_type
  FROM c
)
SELECT object_class, object_id, change_id, table_name, row_key, field, action, changed_at, user_id, event_type,
       old_value, new_value
FROM t WHERE event_type IS NOT NULL
