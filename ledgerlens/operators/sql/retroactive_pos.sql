-- Receipts or invoices entered, or invoices dated, on or before the order date.
WITH h AS (SELECT DISTINCT * FROM po_history), p AS (SELECT DISTINCT po_id, po_line, po_date FROM po_lines),
j AS (SELECT h.*, p.po_date FROM h JOIN p USING (po_id, po_line))
SELECT doc_id, doc_line, 'receipt_entry' AS reason, po_id, po_line, po_date, entry_date FROM j WHERE event_type = '1' AND entry_date <= po_date
UNION ALL
SELECT doc_id, doc_line, 'invoice_entry', po_id, po_line, po_date, entry_date FROM j WHERE event_type IN ('2', '3', '4') AND entry_date <= po_date
UNION ALL
SELECT doc_id, doc_line, 'invoice_date', po_id, po_line, po_date, entry_date FROM j WHERE event_type IN ('2', '3', '4') AND doc_date <= po_date
