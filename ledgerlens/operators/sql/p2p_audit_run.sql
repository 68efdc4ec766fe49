-- Purchasing audit summary per order line: EUR value, open, over-delivered, duplicate pairs, retroactive, blanket.
WITH pl AS (
WITH r AS (
  SELECT upper(trim(from_currency)) AS cur,
         CAST(strptime(CAST(99999999 - CAST(valid_from_inv AS INTEGER) AS VARCHAR), '%Y%m%d') AS DATE) AS vf,
         arg_min(CASE WHEN rate < 0 THEN 1.0 / abs(CAST(rate AS DOUBLE)) ELSE CAST(rate AS DOUBLE) END
                 * coalesce(to_factor, 1) / coalesce(from_factor, 1),
                 (rate, coalesce(from_factor, 1), coalesce(to_factor, 1))) AS mult
  FROM fx_rates WHERE upper(trim(rate_type)) = 'M' AND upper(trim(to_currency)) = 'EUR' AND rate <> 0 GROUP BY ALL
), p AS (SELECT DISTINCT *, upper(trim(currency)) AS cur FROM po_lines),
j AS (SELECT p.*, r.mult FROM p ASOF LEFT JOIN r ON p.cur = r.cur AND p.po_date >= r.vf)
SELECT po_id, po_line, company, supplier_id, material_group AS category, value,
       round(value * pow(10, 2 - coalesce(cu.decimals, 2)) * CASE WHEN j.cur = 'EUR' THEN 1.0 ELSE coalesce(mult, 1.0) END, 4) AS value_eur,
       coalesce(j.cur <> 'EUR', true) AND mult IS NULL AS rate_missing,
       upper(trim(created_by)) AS creator,
       CASE WHEN NOT deleted AND NOT invoiced THEN value ELSE 0 END AS open_value
FROM j LEFT JOIN currencies cu ON upper(trim(cu.currency)) = j.cur
),
op AS (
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
),
tv AS (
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
),
dp AS (
WITH p AS (SELECT DISTINCT * FROM po_lines WHERE NOT deleted AND material IS NOT NULL)
SELECT a.po_id AS po_id_a, a.po_line AS po_line_a, b.po_id AS po_id_b, b.po_line AS po_line_b, a.supplier_id,
       a.material, CAST(abs(b.po_date - a.po_date) AS INTEGER) AS days_apart, a.quantity = b.quantity AS same_quantity
FROM p a JOIN p b ON a.supplier_id = b.supplier_id AND a.material = b.material AND a.po_id < b.po_id
                  AND abs(b.po_date - a.po_date) <= 30
),
rp AS (
WITH h AS (SELECT DISTINCT * FROM po_history), p AS (SELECT DISTINCT po_id, po_line, po_date FROM po_lines),
j AS (SELECT h.*, p.po_date FROM h JOIN p USING (po_id, po_line))
SELECT doc_id, doc_line, 'receipt_entry' AS reason, po_id, po_line, po_date, entry_date FROM j WHERE event_type = '1' AND entry_date <= po_date
UNION ALL
SELECT doc_id, doc_line, 'invoice_entry', po_id, po_line, po_date, entry_date FROM j WHERE event_type IN ('2', '3', '4') AND entry_date <= po_date
UNION ALL
SELECT doc_id, doc_line, 'invoice_date', po_id, po_line, po_date, entry_date FROM j WHERE event_type IN ('2', '3', '4') AND doc_date <= po_date
),
bp AS (
WITH p AS (SELECT DISTINCT * FROM po_lines),
b AS (
  SELECT po_id, po_line, supplier_id,
         CASE WHEN quantity = value THEN 'quantity_equals_value' ELSE 'unit_price_one' END AS reason
  FROM p WHERE value <> 0 AND (quantity = value OR (price_unit <> 0 AND price / price_unit = 1))
)
SELECT b.*, count(*) OVER (PARTITION BY supplier_id) AS supplier_lines FROM b
),
dc AS (
  SELECT po_id, po_line, count(*) AS n FROM (
    SELECT po_id_a AS po_id, po_line_a AS po_line FROM dp UNION ALL SELECT po_id_b, po_line_b FROM dp) GROUP BY ALL
)
SELECT pl.po_id, pl.po_line, pl.value_eur,
       EXISTS (SELECT 1 FROM op WHERE op.po_id = pl.po_id AND op.po_line = pl.po_line) AS is_open,
       coalesce((SELECT bool_or(gr_over OR ir_over) FROM tv WHERE tv.po_id = pl.po_id AND tv.po_line = pl.po_line), false) AS over_delivered,
       coalesce(dc.n, 0) AS duplicate_pairs,
       EXISTS (SELECT 1 FROM rp WHERE rp.po_id = pl.po_id AND rp.po_line = pl.po_line) AS retroactive,
       EXISTS (SELECT 1 FROM bp WHERE bp.po_id = pl.po_id AND bp.po_line = pl.po_line) AS blanket
FROM pl LEFT JOIN dc USING (po_id, po_line)
