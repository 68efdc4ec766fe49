-- Suppliers with activity since 2022-01-01: orders, invoices, postings.
WITH h AS (SELECT DISTINCT company, fiscal_year, doc_id, doc_type FROM doc_headers WHERE trim(status) = '' AND posting_date >= DATE '2022-01-01'),
l AS (SELECT l.*, h.doc_type FROM (SELECT DISTINCT * FROM doc_lines) l JOIN h USING (company, fiscal_year, doc_id)),
po AS (SELECT DISTINCT supplier_id AS partner_id FROM po_lines WHERE po_date >= DATE '2022-01-01'),
inv AS (SELECT DISTINCT partner_id FROM l WHERE account_type = 'K' AND doc_type IN ('KR', 'RE')),
post AS (SELECT DISTINCT partner_id FROM l WHERE partner_id IS NOT NULL)
SELECT s.partner_id, s.name, s.account_group,
       s.partner_id IN (SELECT partner_id FROM po) AS has_po,
       s.partner_id IN (SELECT partner_id FROM inv) AS has_invoice,
       s.partner_id IN (SELECT partner_id FROM post) AS has_posting,
       (s.partner_id IN (SELECT partner_id FROM po) OR s.partner_id IN (SELECT partner_id FROM inv)
        OR s.partner_id IN (SELECT partner_id FROM post)) AS active
FROM partners s WHERE s.partner_kind = 'S'
