-- Accounts closing the year at zero, and whether they moved.
WITH t AS (
  SELECT *, p01+p02+p03+p04+p05+p06+p07+p08+p09+p10+p11+p12+p13+p14+p15+p16 AS mv
  FROM ledger_totals WHERE ledger = '00'
), a AS (
  SELECT company, account, fiscal_year, sum(opening) AS opening,
         coalesce(sum(CASE WHEN side = 'S' THEN mv END), 0) AS debit,
         coalesce(-sum(CASE WHEN side = 'H' THEN mv END), 0) AS credit
  FROM t GROUP BY ALL
)
SELECT company, account, fiscal_year, debit, credit, (debit <> 0 OR credit <> 0) AS with_movement
FROM a WHERE opening + debit - credit = 0
