-- Supplier and customer items of posted documents, open or cleared, with document flags.
WITH l AS (SELECT DISTINCT * FROM doc_lines),
d AS (
  SELECT company, fiscal_year, doc_id, bool_or(po_id IS NOT NULL) AS has_po,
         count(DISTINCT CASE WHEN account_type IN ('K', 'D') THEN partner_id END) > 1 AS several_partners
  FROM l GROUP BY ALL
), h AS (SELECT DISTINCT company, fiscal_year, doc_id, doc_type, posting_date FROM doc_headers WHERE trim(status) = '')
SELECT l.company, l.fiscal_year, l.doc_id, l.line, l.account_type, l.partner_id, h.doc_type, h.posting_date,
       CASE WHEN o THEN 'open' ELSE 'cleared' END AS status,
       CASE WHEN o THEN NULL ELSE l.clearing_doc END AS clearing_doc,
       CASE WHEN o THEN NULL ELSE l.clearing_date END AS clearing_date,
       CASE WHEN l.side = 'H' THEN -l.local_amount ELSE l.local_amount END AS signed_local, d.has_po, d.several_partners
FROM (SELECT *, (trim(clearing_doc) = '' OR clearing_date IS NULL OR clearing_date = DATE '1900-01-01') AS o
      FROM l WHERE account_type IN ('K', 'D')) l
JOIN h USING (company, fiscal_year, doc_id) JOIN d USING (company, fiscal_year, doc_id)
