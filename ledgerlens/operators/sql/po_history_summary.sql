-- Per order line: first receipt and invoice, signed quantity and value totals.
WITH h AS (SELECT DISTINCT *, CASE WHEN side = 'H' THEN -1 ELSE 1 END AS sg FROM po_history),
t AS (
  SELECT po_id, po_line,
         min(posting_date) FILTER (WHERE event_type = '1') AS first_receipt,
         min(posting_date) FILTER (WHERE event_type IN ('2', '3', '4')) AS first_invoice,
         coalesce(sum(sg * quantity) FILTER (WHERE event_type = '1'), 0) AS gr_quantity,
         coalesce(sum(sg * amount) FILTER (WHERE event_type = '1'), 0) AS gr_value,
         coalesce(sum(sg * quantity) FILTER (WHERE event_type IN ('2', '3', '4')), 0) AS ir_quantity,
         coalesce(sum(sg * amount) FILTER (WHERE event_type IN ('2', '3', '4')), 0) AS ir_value
  FROM h GROUP BY ALL
)
SELECT p.po_id, p.po_line, t.first_receipt, t.first_invoice, coalesce(t.gr_quantity, 0) AS gr_quantity,
       coalesce(t.gr_value, 0) AS gr_value, coalesce(t.ir_quantity, 0) AS ir_quantity, coalesce(t.ir_value, 0) AS ir_value
FROM (SELECT DISTINCT po_id, po_line FROM po_lines) p LEFT JOIN t USING (po_id, po_line)
