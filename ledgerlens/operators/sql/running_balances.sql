-- Movement and cumulative balance for periods 0..16 per account and year.
WITH t AS (SELECT * FROM ledger_totals WHERE ledger = '00'),
long AS (
  SELECT company, account, fiscal_year, 0 AS period, opening AS mv FROM t
  UNION ALL SELECT company, account, fiscal_year, 1, p01 FROM t UNION ALL SELECT company, account, fiscal_year, 2, p02 FROM t
  UNION ALL SELECT company, account, fiscal_year, 3, p03 FROM t UNION ALL SELECT company, account, fiscal_year, 4, p04 FROM t
  UNION ALL SELECT company, account, fiscal_year, 5, p05 FROM t UNION ALL SELECT company, account, fiscal_year, 6, p06 FROM t
  UNION ALL SELECT company, account, fiscal_year, 7, p07 FROM t UNION ALL SELECT company, account, fiscal_year, 8, p08 FROM t
  UNION ALL SELECT company, account, fiscal_year, 9, p09 FROM t UNION ALL SELECT company, account, fiscal_year, 10, p10 FROM t
  UNION ALL SELECT company, account, fiscal_year, 11, p11 FROM t UNION ALL SELECT company, account, fiscal_year, 12, p12 FROM t
  UNION ALL SELECT company, account, fiscal_year, 13, p13 FROM t UNION ALL SELECT company, account, fiscal_year, 14, p14 FROM t
  UNION ALL SELECT company, account, fiscal_year, 15, p15 FROM t UNION ALL SELECT company, account, fiscal_year, 16, p16 FROM t
), m AS (SELECT company, account, fiscal_year, period, sum(mv) AS movement FROM long GROUP BY ALL)
SELECT *, sum(movement) OVER (PARTITION BY company, account, fiscal_year ORDER BY period) AS balance FROM m
