-- Users who both invoice and pay in purchasing, or bill and collect in sales.
WITH h AS (SELECT DISTINCT company, fiscal_year, doc_id, doc_type, upper(trim(user_id)) AS u FROM doc_headers WHERE trim(status) = ''),
a AS (
  SELECT u AS user_id,
         count(*) FILTER (WHERE upper(trim(doc_type)) IN ('KR', 'RE')) AS p2p_invoices,
         count(*) FILTER (WHERE upper(trim(doc_type)) = 'KZ') AS p2p_payments,
         count(*) FILTER (WHERE upper(trim(doc_type)) = 'DR') AS o2c_invoices,
         count(*) FILTER (WHERE upper(trim(doc_type)) = 'DZ') AS o2c_payments
  FROM h WHERE u IS NOT NULL AND u <> '' GROUP BY ALL
)
SELECT *, p2p_invoices > 0 AND p2p_payments > 0 AS conflicted_p2p, o2c_invoices > 0 AND o2c_payments > 0 AS conflicted_o2c,
       p2p_invoices > 0 AND p2p_payments > 0 AND o2c_invoices > 0 AND o2c_payments > 0 AS conflicted_both
FROM a WHERE (p2p_invoices > 0 AND p2p_payments > 0) OR (o2c_invoices > 0 AND o2c_payments > 0)
