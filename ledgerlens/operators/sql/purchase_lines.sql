-- Order lines with EUR value at the order date, category, creator and open value.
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
