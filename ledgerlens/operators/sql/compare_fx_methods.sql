-- Per document: debit value in EUR at dated rates and at the rate in force on 2024-12-31.
WITH r AS (
  SELECT upper(trim(from_currency)) AS cur,
         CAST(strptime(CAST(99999999 - CAST(valid_from_inv AS INTEGER) AS VARCHAR), '%Y%m%d') AS DATE) AS vf,
         arg_min(CASE WHEN rate < 0 THEN 1.0 / abs(CAST(rate AS DOUBLE)) ELSE CAST(rate AS DOUBLE) END
                 * coalesce(to_factor, 1) / coalesce(from_factor, 1),
                 (rate, coalesce(from_factor, 1), coalesce(to_factor, 1))) AS mult
  FROM fx_rates WHERE upper(trim(rate_type)) = 'M' AND upper(trim(to_currency)) = 'EUR' AND rate <> 0
  GROUP BY ALL
), l AS (
  SELECT l.company, l.fiscal_year, l.doc_id, l.line, l.local_amount, h.posting_date, DATE '2024-12-31' AS flat_day,
         upper(trim(c.currency)) AS cur
  FROM (SELECT DISTINCT * FROM doc_lines WHERE side = 'S') l
  JOIN (SELECT DISTINCT company, fiscal_year, doc_id, posting_date FROM doc_headers) h USING (company, fiscal_year, doc_id)
  LEFT JOIN companies c USING (company)
), d AS (SELECT l.*, r.mult AS m_dated FROM l ASOF LEFT JOIN r ON l.cur = r.cur AND l.posting_date >= r.vf),
f AS (SELECT d.*, r.mult AS m_flat FROM d ASOF LEFT JOIN r ON d.cur = r.cur AND d.flat_day >= r.vf),
x AS (
  SELECT f.*, pow(10, 2 - coalesce(cu.decimals, 2)) AS shift FROM f LEFT JOIN currencies cu ON upper(trim(cu.currency)) = f.cur
), s AS (
  SELECT company, fiscal_year, doc_id, sum(local_amount) AS debit_local,
         sum(round(local_amount * shift * CASE WHEN cur = 'EUR' THEN 1.0 ELSE coalesce(m_flat, 1.0) END, 4)) AS amount_flat,
         sum(round(local_amount * shift * CASE WHEN cur = 'EUR' THEN 1.0 ELSE coalesce(m_dated, 1.0) END, 4)) AS amount_dated
  FROM x GROUP BY ALL
)
SELECT *, amount_dated - amount_flat AS difference FROM s
