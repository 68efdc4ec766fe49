-- Non-zero lines with quantity equal to value or unit price 1, with the supplier's count of such lines.
WITH p AS (SELECT DISTINCT * FROM po_lines),
b AS (
  SELECT po_id, po_line, supplier_id,
         CASE WHEN quantity = value THEN 'quantity_equals_value' ELSE 'unit_price_one' END AS reason
  FROM p WHERE value <> 0 AND (quantity = value OR (price_unit <> 0 AND price / price_unit = 1))
)
SELECT b.*, count(*) OVER (PARTITION BY supplier_id) AS supplier_lines FROM b
