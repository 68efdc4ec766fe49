-- Lines of different orders for one supplier and material within 30 days.
WITH p AS (SELECT DISTINCT * FROM po_lines WHERE NOT deleted AND material IS NOT NULL)
SELECT a.po_id AS po_id_a, a.po_line AS po_line_a, b.po_id AS po_id_b, b.po_line AS po_line_b, a.supplier_id,
       a.material, CAST(abs(b.po_date - a.po_date) AS INTEGER) AS days_apart, a.quantity = b.quantity AS same_quantity
FROM p a JOIN p b ON a.supplier_id = b.supplier_id AND a.material = b.material AND a.po_id < b.po_id
                  AND abs(b.po_date - a.po_date) <= 30
