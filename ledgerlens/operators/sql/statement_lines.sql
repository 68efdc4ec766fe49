-- Closing balances by statement category plus compound lines per company and year.
WITH t AS (
  SELECT *, p01+p02+p03+p04+p05+p06+p07+p08+p09+p10+p11+p12+p13+p14+p15+p16 AS mv
  FROM ledger_totals WHERE ledger = '00'
), tb AS (SELECT company, account, fiscal_year, sum(opening) + sum(mv) AS closing FROM t GROUP BY ALL),
cat AS (
  SELECT company, account,
         arg_min(statement_category, (CASE upper(trim(lang)) WHEN 'EN' THEN 0 WHEN 'DE' THEN 1 ELSE 2 END,
                 short_text IS NULL, short_text, account_class, recon_kind, statement_category, group_account)) AS sc
  FROM accounts WHERE trim(coalesce(account, '')) <> '' GROUP BY ALL
), c AS (
  SELECT tb.company, tb.fiscal_year, coalesce(cat.sc, 'UNMAPPED') AS line_name, sum(closing) AS amount
  FROM tb LEFT JOIN cat USING (company, account) GROUP BY ALL
), w AS (
  SELECT company, fiscal_year,
         coalesce(sum(amount) FILTER (WHERE line_name = 'CASH'), 0) AS cash, coalesce(sum(amount) FILTER (WHERE line_name = 'AR'), 0) AS ar,
         coalesce(sum(amount) FILTER (WHERE line_name = 'CA'), 0) AS ca, coalesce(sum(amount) FILTER (WHERE line_name = 'PPE'), 0) AS ppe,
         coalesce(sum(amount) FILTER (WHERE line_name = 'CL'), 0) AS cl, coalesce(sum(amount) FILTER (WHERE line_name = 'AP'), 0) AS ap,
         coalesce(sum(amount) FILTER (WHERE line_name = 'LTD'), 0) AS ltd, coalesce(sum(amount) FILTER (WHERE line_name = 'EQ'), 0) AS eq,
         coalesce(sum(amount) FILTER (WHERE line_name = 'REV'), 0) AS rev, coalesce(sum(amount) FILTER (WHERE line_name = 'RED'), 0) AS red,
         coalesce(sum(amount) FILTER (WHERE line_name = 'COGS'), 0) AS cogs, coalesce(sum(amount) FILTER (WHERE line_name = 'SGA'), 0) AS sga,
         coalesce(sum(amount) FILTER (WHERE line_name = 'DEP'), 0) AS dep, coalesce(sum(amount) FILTER (WHERE line_name = 'OTHER'), 0) AS oth
  FROM c GROUP BY ALL
)
SELECT company, fiscal_year, line_name, false AS is_compound, amount FROM c
UNION ALL SELECT company, fiscal_year, 'current_assets', true, cash + ar + ca FROM w
UNION ALL SELECT company, fiscal_year, 'current_liabilities', true, -(cl + ap) FROM w
UNION ALL SELECT company, fiscal_year, 'total_liabilities', true, -(cl + ap + ltd) FROM w
UNION ALL SELECT company, fiscal_year, 'equity', true, -eq FROM w
UNION ALL SELECT company, fiscal_year, 'net_sales', true, -(rev + red) FROM w
UNION ALL SELECT company, fiscal_year, 'ebit', true, -(rev + red + cogs + sga + dep + oth) FROM w
UNION ALL SELECT company, fiscal_year, 'total_assets', true, cash + ar + ca + ppe FROM w
