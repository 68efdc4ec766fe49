-- Gross sales, reductions, net sales, cost of goods and gross profit per company and period.
WITH cat AS (
  SELECT company, account,
         arg_min(statement_category, (CASE upper(trim(lang)) WHEN 'EN' THEN 0 WHEN 'DE' THEN 1 ELSE 2 END,
                 short_text IS NULL, short_text, account_class, recon_kind, statement_category, group_account)) AS sc
  FROM accounts WHERE trim(coalesce(account, '')) <> '' GROUP BY ALL
), l AS (
  SELECT l.company, l.fiscal_year, h.period, upper(trim(h.origin)) AS origin, coalesce(cat.sc, 'UNMAPPED') AS c,
         CASE WHEN l.side = 'H' THEN -l.local_amount ELSE l.local_amount END AS a
  FROM (SELECT DISTINCT * FROM doc_lines) l
  JOIN (SELECT DISTINCT company, fiscal_year, doc_id, period, origin FROM doc_headers WHERE trim(status) = '') h
    USING (company, fiscal_year, doc_id)
  LEFT JOIN cat ON cat.company = l.company AND cat.account = l.account
), t AS (
  SELECT company, fiscal_year, period, -coalesce(sum(a) FILTER (WHERE c = 'REV'), 0) AS gross_sales,
         -coalesce(sum(a) FILTER (WHERE c = 'RED'), 0) AS reductions, coalesce(sum(a) FILTER (WHERE c = 'COGS'), 0) AS cost_of_goods,
         -coalesce(sum(a) FILTER (WHERE c = 'REV' AND origin = 'VBRK'), 0) AS billed_sales
  FROM l GROUP BY ALL
)
SELECT company, fiscal_year, period, gross_sales, reductions, gross_sales + reductions AS net_sales, cost_of_goods,
       gross_sales + reductions - cost_of_goods AS gross_profit, billed_sales
FROM t
