-- Released, undeleted, unfinished order lines above 10 as of 2024-12-31.
WITH h AS (SELECT DISTINCT *, CASE WHEN side = 'H' THEN -1 ELSE 1 END AS sg FROM po_history WHERE posting_date <= DATE '2024-12-31'),
t AS (
  SELECT po_id, po_line, coalesce(sum(sg * quantity) FILTER (WHERE event_type = '1'), 0) AS grq,
         coalesce(sum(sg * amount) FILTER (WHERE event_type IN ('2', '3', '4')), 0) AS irv
  FROM h GROUP BY ALL
)
SELECT p.po_id, p.po_line, p.supplier_id, p.value, coalesce(t.grq, 0) >= p.quantity AS fully_received,
       coalesce(t.irv, 0) >= p.value AS fully_invoiced, CAST(DATE '2024-12-31' - p.po_date AS INTEGER) AS age_days,
       DATE '2024-12-31' - p.po_date > 180 AS older_than_180
FROM (SELECT DISTINCT * FROM po_lines) p LEFT JOIN t USING (po_id, po_line)
WHERE p.release_status = 'R' AND NOT p.deleted AND p.po_date <= DATE '2024-12-31' AND p.value > 10
  AND NOT (p.delivered AND p.invoiced)
