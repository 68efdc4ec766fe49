-- Each line's local amount in EUR at the M rate in force on its posting date (as-of join).
WITH r AS (
  SELECT upper(trim(from_currency)) AS cur,
         CAST(strptime(CAST(99999999 - CAST(valid_from_inv AS INTEGER) AS VARCHAR), '%Y%m%d') AS DATE) AS vf,
         arg_min(CASE WHEN rate < 0 THEN 1.0 / abs(CAST(rate AS DOUBLE)) ELSE CAST(rate AS DOUBLE) END
                 * coalesce(to_factor, 1) / coalesce(from_factor, 1),
                 (rate, coalesce(from_factor, 1), coalesce(to_factor, 1))) AS mult
  FROM fx_rates WHERE upper(trim(rate_type)) = 'M' AND upper(trim(to_currency)) = 'EUR' AND rate <> 0
  GROUP BY ALL
), l AS (
  SELECT l.company, l.fiscal_year, l.doc_id, l.line, l.local_amount, h.posting_date, upper(trim(c.currency)) AS cur
  FROM (SELECT DISTINCT * FROM doc_lines) l
  JOIN (SELECT DISTINCT company, fiscal_year, doc_id, posting_date FROM doc_headers) h USING (company, fiscal_year, doc_id)
  LEFT JOIN companies c USING (company)
), j AS (
  SELECT l.*, r.mult FROM l ASOF LEFT JOIN r ON l.cur = r.cur AND l.posting_date >= r.vf
)
SELECT j.company, j.fiscal_year, j.doc_id, j.line, j.local_amount,
       CASE WHEN j.cur = 'EUR' THEN 1.0 ELSE coalesce(j.mult, 1.0) END AS effective_rate,
       round(j.local_amount * pow(10, 2 - coalesce(cu.decimals, 2))
             * CASE WHEN j.cur = 'EUR' THEN 1.0 ELSE coalesce(j.mult, 1.0) END, 4) AS amount_eur,
       coalesce(j.cur <> 'EUR', true) AND j.mult IS NULL AS rate_missing
FROM j LEFT JOIN currencies cu ON upper(trim(cu.currency)) = j.cur
