-- Stock of each company and material around every goods movement; issues at the average price paid.
WITH r AS (
  SELECT upper(trim(from_currency)) AS cur,
         CAST(strptime(CAST(99999999 - CAST(valid_from_inv AS INTEGER) AS VARCHAR), '%Y%m%d') AS DATE) AS vf,
         arg_min(CASE WHEN rate < 0 THEN 1.0 / abs(CAST(rate AS DOUBLE)) ELSE CAST(rate AS DOUBLE) END
                 * coalesce(to_factor, 1) / coalesce(from_factor, 1),
                 (rate, coalesce(from_factor, 1), coalesce(to_factor, 1))) AS mult
  FROM fx_rates WHERE upper(trim(rate_type)) = 'M' AND upper(trim(to_currency)) = 'EUR' AND rate <> 0
  GROUP BY ALL
), event AS (
  SELECT DISTINCT o.company, o.material, h.posting_date, h.movement_type, h.doc_id, h.doc_line, h.currency,
         CASE WHEN h.side = 'S' THEN 1 ELSE -1 END AS way, h.quantity, h.amount
  FROM po_history h JOIN po_lines o USING (po_id, po_line) WHERE h.event_type = '1' AND o.material IS NOT NULL
), receipt AS (
  SELECT e.company, e.material, e.posting_date, CASE WHEN movement_type = '102' THEN 'receipt reversal' ELSE 'receipt' END AS kind,
         e.doc_id, e.doc_line AS line, way * quantity AS quantity,
         CAST(round(way * amount * pow(10, 2 - coalesce(c.decimals, 2))
                    * CASE WHEN e.currency = 'EUR' THEN 1.0 ELSE coalesce(r.mult, 1.0) END, 4) AS DECIMAL(19, 4)) AS value_eur
  FROM event e ASOF LEFT JOIN r ON e.currency = r.cur AND e.posting_date >= r.vf LEFT JOIN currencies c ON c.currency = e.currency
), price AS (
  SELECT company, material, CASE WHEN sum(quantity) > 0 THEN CAST(sum(value_eur) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) END AS price
  FROM receipt GROUP BY ALL
), movement AS (
  SELECT * FROM receipt
  UNION ALL
  SELECT company, material, created_on, CASE WHEN doc_type = '602' THEN 'return' ELSE 'issue' END, doc_id, line, signed,
         CAST(round(CAST(signed AS DOUBLE) * coalesce(price, 0), 4) AS DECIMAL(19, 4))
  FROM (SELECT DISTINCT *, CASE WHEN doc_type = '602' THEN quantity ELSE -quantity END AS signed FROM sales_items WHERE kind = 'issue')
  LEFT JOIN price USING (company, material)
), summed AS (
  SELECT *, sum(quantity) OVER w AS stock_after, sum(value_eur) OVER w AS value_after FROM movement
  WINDOW w AS (PARTITION BY company, material ORDER BY posting_date, quantity < 0, doc_id, line, kind ROWS UNBOUNDED PRECEDING)
)
SELECT company, material, posting_date, kind, doc_id, line, quantity, value_eur, stock_after - quantity AS stock_before,
       stock_after, value_after - value_eur AS value_before, value_after, stock_after < 0 AS short
FROM summed
