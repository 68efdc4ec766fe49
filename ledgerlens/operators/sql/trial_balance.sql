-- Trial balance from period columns of ledger 00.
WITH t AS (
  SELECT *, p01+p02+p03+p04+p05+p06+p07+p08+p09+p10+p11+p12+p13+p14+p15+p16 AS mv
  FROM ledger_totals WHERE ledger = '00'
), a AS (
  SELECT company, account, fiscal_year, min(currency) AS currency, sum(opening) AS opening,
         coalesce(sum(CASE WHEN side = 'S' THEN mv END), 0) AS debit,
         coalesce(-sum(CASE WHEN side = 'H' THEN mv END), 0) AS credit
  FROM t GROUP BY ALL
)
SELECT *, debit - credit AS movement, opening + debit - credit AS closing FROM a
