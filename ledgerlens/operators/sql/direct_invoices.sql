-- Direct supplier invoices (no PO line) and credit memos per supplier and year, exceptions left out.
WITH l AS (SELECT DISTINCT * FROM doc_lines),
d AS (SELECT company, fiscal_year, doc_id, bool_or(po_id IS NOT NULL) AS has_po FROM l GROUP BY ALL),
h AS (SELECT DISTINCT company, fiscal_year, doc_id, doc_type FROM doc_headers WHERE trim(status) = '' AND doc_type IN ('KR', 'KG')),
k AS (
  SELECT l.*, h.doc_type FROM l JOIN h USING (company, fiscal_year, doc_id) JOIN d USING (company, fiscal_year, doc_id)
  WHERE l.account_type = 'K' AND l.partner_id IS NOT NULL AND (h.doc_type = 'KG' OR NOT d.has_po)
    AND l.partner_id NOT IN (SELECT partner_id FROM partners WHERE upper(trim(account_group)) IN ('EMPL', 'ICPY'))
)
SELECT company, partner_id, fiscal_year,
       count(DISTINCT CASE WHEN doc_type = 'KR' THEN doc_id END) AS invoice_count,
       coalesce(sum(CASE WHEN doc_type = 'KR' THEN local_amount END), 0) AS invoice_value,
       count(DISTINCT CASE WHEN doc_type = 'KG' THEN doc_id END) AS credit_count,
       coalesce(sum(CASE WHEN doc_type = 'KG' THEN local_amount END), 0) AS credit_value
FROM k GROUP BY ALL
