-- Order, delivery and billing lines of productive companies, with their value in EUR when created.
WITH item AS (SELECT DISTINCT * FROM sales_items),
r AS (
  SELECT upper(trim(from_currency)) AS cur,
         CAST(strptime(CAST(99999999 - CAST(valid_from_inv AS INTEGER) AS VARCHAR), '%Y%m%d') AS DATE) AS vf,
         arg_min(CASE WHEN rate < 0 THEN 1.0 / abs(CAST(rate AS DOUBLE)) ELSE CAST(rate AS DOUBLE) END
                 * coalesce(to_factor, 1) / coalesce(from_factor, 1),
                 (rate, coalesce(from_factor, 1), coalesce(to_factor, 1))) AS mult
  FROM fx_rates WHERE upper(trim(rate_type)) = 'M' AND upper(trim(to_currency)) = 'EUR' AND rate <> 0
  GROUP BY ALL
), typed AS (
  SELECT i.*, coalesce('RE' IN (i.doc_type, p.doc_type, g.doc_type), false) OR coalesce(i.doc_type = 'RE', false)
              OR coalesce(p.doc_type = 'RE', false) OR coalesce(g.doc_type = 'RE', false) AS is_return
  FROM item i
  LEFT JOIN item p ON p.doc_id = i.ref_id AND p.line = i.ref_line AND p.kind = i.ref_kind
  LEFT JOIN item g ON g.doc_id = p.ref_id AND g.line = p.ref_line AND g.kind = p.ref_kind
  WHERE i.kind <> 'issue' AND i.company IN (SELECT company FROM companies WHERE productive)
), priced AS (
  SELECT t.*, r.mult, CASE WHEN is_return THEN -net_value ELSE net_value END AS signed_value
  FROM typed t ASOF LEFT JOIN r ON upper(trim(t.currency)) = r.cur AND t.created_on >= r.vf
)
SELECT doc_id, line, kind, doc_type, sales_org, company, customer_id, material, quantity, created_on,
       upper(trim(created_by)) AS created_by, is_return, rejection IS NOT NULL AS rejected, p.currency, signed_value,
       round(signed_value * pow(10, 2 - coalesce(cu.decimals, 2))
             * CASE WHEN p.currency = 'EUR' THEN 1.0 ELSE coalesce(mult, 1.0) END, 4) AS value_eur,
       p.currency <> 'EUR' AND mult IS NULL AS rate_missing
FROM priced p LEFT JOIN currencies cu ON cu.currency = p.currency
