-- Changes to accounting documents with the document's payables, receivables, manual character and debit value.
WITH c AS (SELECT DISTINCT * FROM change_log WHERE upper(trim(object_class)) = 'BELEG'),
k AS (SELECT change_id, substr(object_id, 1, 4) AS company, substr(object_id, 5, 10) AS doc_id,
             TRY_CAST(substr(object_id, 15, 4) AS INTEGER) AS fiscal_year, field, action,
             upper(trim(field)) = 'AUGDT' AS is_clearing_date FROM c),
h AS (SELECT DISTINCT company, fiscal_year, doc_id FROM doc_headers),
m AS (
  SELECT DISTINCT company, fiscal_year, doc_id,
         coalesce(upper(trim(origin)) = 'BKPF', false) AND trim(coalesce(batch, '')) = ''
         AND coalesce(regexp_full_match(upper(trim(user_id)), 'U[0-9]{4}'), false)
         AND coalesce(upper(trim(tcode)) IN ('FB01','FB50','FB60','FB65','FB70','FB75','F-02','F-43','F-04','FB05','FB08'), false)
         AND NOT coalesce(upper(trim(tcode)) IN ('FF67','FEBAN'), false) AS manual
  FROM doc_headers WHERE trim(status) = ''
), d AS (
  SELECT company, fiscal_year, doc_id, bool_or(account_type = 'K') AS has_ap, bool_or(account_type = 'D') AS has_ar,
         coalesce(sum(local_amount) FILTER (WHERE side = 'S'), 0) AS value
  FROM (SELECT DISTINCT * FROM doc_lines) GROUP BY ALL
)
SELECT k.change_id, k.company, k.doc_id, k.fiscal_year, k.field, k.action, k.is_clearing_date,
       h.doc_id IS NOT NULL AS found,
       CASE WHEN h.doc_id IS NOT NULL THEN coalesce(d.has_ap, false) END AS has_ap,
       CASE WHEN h.doc_id IS NOT NULL THEN coalesce(d.has_ar, false) END AS has_ar,
       CASE WHEN h.doc_id IS NOT NULL THEN m.manual END AS manual,
       CASE WHEN h.doc_id IS NOT NULL THEN coalesce(d.value, 0) END AS value
FROM k LEFT JOIN h USING (company, fiscal_year, doc_id) LEFT JOIN d USING (company, fiscal_year, doc_id)
LEFT JOIN m USING (company, fiscal_year, doc_id)
