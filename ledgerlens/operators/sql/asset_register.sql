-- Asset accounts per company and year: acquisitions, retirements, depreciation and book value change.
WITH r AS (
  SELECT upper(trim(from_currency)) AS cur,
         CAST(strptime(CAST(99999999 - CAST(valid_from_inv AS INTEGER) AS VARCHAR), '%Y%m%d') AS DATE) AS vf,
         arg_min(CASE WHEN rate < 0 THEN 1.0 / abs(CAST(rate AS DOUBLE)) ELSE CAST(rate AS DOUBLE) END
                 * coalesce(to_factor, 1) / coalesce(from_factor, 1),
                 (rate, coalesce(from_factor, 1), coalesce(to_factor, 1))) AS mult
  FROM fx_rates WHERE upper(trim(rate_type)) = 'M' AND upper(trim(to_currency)) = 'EUR' AND rate <> 0 GROUP BY ALL
), a AS (
  SELECT l.*, h.doc_type, h.posting_date, h.period, upper(trim(c.currency)) AS cur,
         CASE WHEN l.side = 'H' THEN -l.local_amount ELSE l.local_amount END AS s
  FROM (SELECT DISTINCT * FROM doc_lines WHERE account_type = 'A') l
  JOIN (SELECT DISTINCT company, fiscal_year, doc_id, doc_type, posting_date, period FROM doc_headers WHERE trim(status) = '') h
    USING (company, fiscal_year, doc_id)
  LEFT JOIN companies c ON c.company = l.company
), j AS (SELECT a.*, r.mult FROM a ASOF LEFT JOIN r ON a.cur = r.cur AND a.posting_date >= r.vf),
e AS (
  SELECT j.*, round(s * pow(10, 2 - coalesce(cu.decimals, 2)) * CASE WHEN j.cur = 'EUR' THEN 1.0 ELSE coalesce(mult, 1.0) END, 4) AS s_eur,
         coalesce(j.cur <> 'EUR', true) AND mult IS NULL AS missing
  FROM j LEFT JOIN currencies cu ON upper(trim(cu.currency)) = j.cur
)
SELECT company, account, fiscal_year,
       coalesce(sum(s) FILTER (WHERE doc_type <> 'AF' AND side = 'S'), 0) AS acquisitions,
       -coalesce(sum(s) FILTER (WHERE doc_type <> 'AF' AND side = 'H'), 0) AS retirements,
       -coalesce(sum(s) FILTER (WHERE doc_type = 'AF' AND side = 'H'), 0) AS depreciation,
       sum(s) AS net_change, sum(s_eur) AS net_change_eur,
       count(DISTINCT period) FILTER (WHERE doc_type = 'AF' AND side = 'H') AS periods, count(*) AS postings,
       bool_or(missing) AS rate_missing
FROM e GROUP BY ALL
