-- Period totals against posted ledger lines per company, year, period and account.
WITH t AS (SELECT * FROM ledger_totals WHERE ledger = '00'),
long AS (
  SELECT company, fiscal_year, account, side, p, amt FROM t
  UNPIVOT (amt FOR p IN (p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12, p13, p14, p15, p16))
), tb AS (
  SELECT company, fiscal_year, CAST(substr(p, 2) AS INTEGER) AS period, account,
         coalesce(sum(amt) FILTER (WHERE side = 'S'), 0) AS tb_debit, coalesce(-sum(amt) FILTER (WHERE side = 'H'), 0) AS tb_credit
  FROM long GROUP BY ALL HAVING tb_debit <> 0 OR tb_credit <> 0
), gl AS (
  SELECT l.company, l.fiscal_year, h.period, l.account,
         coalesce(sum(local_amount) FILTER (WHERE side = 'S'), 0) AS gl_debit,
         coalesce(sum(local_amount) FILTER (WHERE side = 'H'), 0) AS gl_credit
  FROM (SELECT DISTINCT * FROM doc_lines) l
  JOIN (SELECT DISTINCT company, fiscal_year, doc_id, period FROM doc_headers WHERE trim(status) = '') h
  USING (company, fiscal_year, doc_id) GROUP BY ALL
)
SELECT company, fiscal_year, period, account, coalesce(tb_debit, 0) AS tb_debit, coalesce(tb_credit, 0) AS tb_credit,
       coalesce(gl_debit, 0) AS gl_debit, coalesce(gl_credit, 0) AS gl_credit,
       (coalesce(tb_debit, 0) - coalesce(tb_credit, 0)) - (coalesce(gl_debit, 0) - coalesce(gl_credit, 0)) AS net_difference,
       tb_debit IS NOT NULL AS in_tb, gl_debit IS NOT NULL AS in_gl,
       abs((coalesce(tb_debit, 0) - coalesce(tb_credit, 0)) - (coalesce(gl_debit, 0) - coalesce(gl_credit, 0))) > 10 AS discrepancy
FROM tb FULL OUTER JOIN gl USING (company, fiscal_year, period, account)
