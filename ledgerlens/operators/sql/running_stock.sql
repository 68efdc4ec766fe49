-- Stock of each order line before and after every goods movement.
WITH m AS (
  SELECT doc_id, doc_line, po_id, po_line, posting_date,
         CASE WHEN movement_type = '102' THEN 'issue' ELSE 'receipt' END AS kind,
         CASE WHEN side = 'H' THEN -quantity ELSE quantity END AS signed_quantity,
         CASE WHEN side = 'H' THEN -amount ELSE amount END AS signed_value
  FROM (SELECT DISTINCT * FROM po_history) WHERE event_type = '1'
), s AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS sequence,
         sum(signed_quantity) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stock_after_quantity,
         sum(signed_value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stock_after_value
  FROM m WINDOW w AS (PARTITION BY po_id, po_line ORDER BY posting_date, doc_id, doc_line)
)
SELECT doc_id, doc_line, po_id, po_line, sequence, posting_date, kind, signed_quantity, signed_value,
       stock_after_quantity - signed_quantity AS stock_before_quantity, stock_after_quantity,
       stock_after_value - signed_value AS stock_before_value, stock_after_value,
       stock_after_quantity < 0 OR stock_after_value < 0 AS negative_stock
FROM s
