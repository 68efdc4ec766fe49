-- Order lines whose receipt or invoice value exceeds the order value by more than 10%.
WITH h AS (SELECT DISTINCT *, CASE WHEN side = 'H' THEN -1 ELSE 1 END AS sg FROM po_history),
t AS (
  SELECT po_id, po_line, coalesce(sum(sg * amount) FILTER (WHERE event_type = '1'), 0) AS gr_value,
         coalesce(sum(sg * amount) FILTER (WHERE event_type IN ('2', '3', '4')), 0) AS ir_value
  FROM h GROUP BY ALL
), j AS (
  SELECT p.po_id, p.po_line, p.value, coalesce(t.gr_value, 0) AS gr_value, coalesce(t.ir_value, 0) AS ir_value
  FROM (SELECT DISTINCT * FROM po_lines) p LEFT JOIN t USING (po_id, po_line)
)
SELECT *, gr_value > 1.10 * value AS gr_over, ir_value > 1.10 * value AS ir_over FROM j
WHERE gr_value > 1.10 * value OR ir_value > 1.10 * value
