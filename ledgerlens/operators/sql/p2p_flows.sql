-- Each order line with its first receipt, first invoice, ledger invoice and payment.
WITH h AS (SELECT DISTINCT * FROM po_history),
r AS (SELECT po_id, po_line, arg_min(doc_id, (posting_date, doc_id)) AS receipt_doc, min(posting_date) AS receipt_date
      FROM h WHERE event_type = '1' GROUP BY ALL),
i AS (SELECT po_id, po_line, arg_min(doc_id, (posting_date, doc_id)) AS invoice_doc, min(posting_date) AS invoice_date
      FROM h WHERE event_type IN ('2', '3', '4') GROUP BY ALL),
re AS (SELECT l.* FROM (SELECT DISTINCT * FROM doc_lines) l
       JOIN (SELECT DISTINCT company, fiscal_year, doc_id FROM doc_headers WHERE trim(status) = '' AND doc_type = 'RE') x
       USING (company, fiscal_year, doc_id)),
ld AS (SELECT po_id, po_line, arg_min(company, (doc_id, company, fiscal_year)) AS ledger_company,
              arg_min(fiscal_year, (doc_id, company, fiscal_year)) AS ledger_fy, min(doc_id) AS ledger_doc
       FROM re WHERE po_id IS NOT NULL AND po_line IS NOT NULL GROUP BY ALL),
k AS (SELECT company, fiscal_year, doc_id, arg_min(clearing_doc, line) AS cdoc, arg_min(clearing_date, line) AS cdate
      FROM re WHERE account_type = 'K' GROUP BY ALL)
SELECT p.po_id, p.po_line, p.po_date, r.receipt_doc, r.receipt_date, i.invoice_doc, i.invoice_date,
       ld.ledger_company, ld.ledger_doc,
       CASE WHEN trim(k.cdoc) <> '' AND k.cdoc <> ld.ledger_doc THEN k.cdoc END AS payment_doc,
       CASE WHEN trim(k.cdoc) <> '' AND k.cdoc <> ld.ledger_doc AND k.cdate <> DATE '1900-01-01' THEN k.cdate END AS payment_date
FROM (SELECT DISTINCT po_id, po_line, po_date FROM po_lines) p
LEFT JOIN r USING (po_id, po_line) LEFT JOIN i USING (po_id, po_line) LEFT JOIN ld USING (po_id, po_line)
LEFT JOIN k ON k.company = ld.ledger_company AND k.fiscal_year = ld.ledger_fy AND k.doc_id = ld.ledger_doc
