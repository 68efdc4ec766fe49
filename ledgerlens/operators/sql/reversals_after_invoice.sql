-- Receipt reversals posted after the first invoice of the same order line.
WITH h AS (SELECT DISTINCT * FROM po_history),
i AS (SELECT po_id, po_line, min(posting_date) AS first_invoice FROM h WHERE event_type IN ('2', '3', '4') GROUP BY ALL)
SELECT h.doc_id, h.doc_line, h.po_id, h.po_line, h.posting_date, i.first_invoice,
       CAST(h.posting_date - i.first_invoice AS INTEGER) AS days_after
FROM h JOIN i USING (po_id, po_line)
WHERE h.event_type = '1' AND h.movement_type = '102' AND h.posting_date > i.first_invoice
