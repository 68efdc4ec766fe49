-- Customer invoices cleared by a document that opens an equal new debit for the same customer and account.
WITH l AS (SELECT DISTINCT * FROM doc_lines WHERE account_type = 'D' AND side = 'S'),
h AS (SELECT DISTINCT company, fiscal_year, doc_id FROM doc_headers WHERE trim(status) = ''),
i AS (SELECT l.* FROM l JOIN h USING (company, fiscal_year, doc_id))
SELECT a.company, a.fiscal_year, a.doc_id, a.line, a.clearing_doc, min(b.line) AS new_line
FROM i a JOIN i b ON b.company = a.company AND b.doc_id = a.clearing_doc AND b.partner_id = a.partner_id
                  AND b.account = a.account AND b.local_amount = a.local_amount
                  AND NOT (b.fiscal_year = a.fiscal_year AND b.doc_id = a.doc_id AND b.line = a.line)
WHERE trim(a.clearing_doc) <> '' AND a.clearing_date IS NOT NULL AND a.clearing_doc <> a.doc_id
GROUP BY ALL
