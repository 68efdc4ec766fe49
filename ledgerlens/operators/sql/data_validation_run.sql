-- The three ledger comparisons, summed up per company and year.
WITH reconcile_tb_gl AS (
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
), reconcile_subledger AS (
  -- Ledger lines on payables/receivables reconciliation accounts against the subledger items, per line.
  WITH l AS (SELECT DISTINCT * FROM doc_lines),
  h AS (SELECT DISTINCT company, fiscal_year, doc_id FROM doc_headers WHERE trim(status) = ''),
  p AS (SELECT l.* FROM l JOIN h USING (company, fiscal_year, doc_id)),
  r AS (SELECT company, account, any_value(upper(trim(recon_kind))) AS kind FROM accounts
        WHERE upper(trim(recon_kind)) IN ('K', 'D') GROUP BY ALL),
  gl AS (SELECT p.company, p.fiscal_year, p.doc_id, p.line, r.kind,
                sum(CASE WHEN side = 'H' THEN -local_amount ELSE local_amount END) AS gl_amount
         FROM p JOIN r USING (company, account) GROUP BY ALL),
  sub AS (SELECT company, fiscal_year, doc_id, line, account_type AS kind,
                 sum(CASE WHEN side = 'H' THEN -local_amount ELSE local_amount END) AS subledger_amount
          FROM p WHERE account_type IN ('K', 'D') GROUP BY ALL)
  SELECT company, fiscal_year, doc_id, line, CASE WHEN kind = 'K' THEN 'AP' ELSE 'AR' END AS ledger,
         coalesce(gl_amount, 0) AS gl_amount, coalesce(subledger_amount, 0) AS subledger_amount,
         coalesce(gl_amount, 0) - coalesce(subledger_amount, 0) AS net_difference,
         gl_amount IS NOT NULL AS in_gl, subledger_amount IS NOT NULL AS in_subledger,
         abs(coalesce(gl_amount, 0) - coalesce(subledger_amount, 0)) > 10 AS discrepancy
  FROM gl FULL OUTER JOIN sub USING (company, fiscal_year, doc_id, line, kind)
), reconcile_report AS (
  -- Yearly account movement from the posted lines against the exported period totals, tolerance 10.
  WITH r AS (
    SELECT company, fiscal_year, account, sum(p01+p02+p03+p04+p05+p06+p07+p08+p09+p10+p11+p12+p13+p14+p15+p16) AS report_movement
    FROM ledger_totals WHERE ledger = '00' GROUP BY ALL
  ), o AS (
    SELECT company, fiscal_year, account, sum(CASE WHEN side = 'H' THEN -local_amount ELSE local_amount END) AS ledger_movement
    FROM (SELECT DISTINCT * FROM doc_lines) JOIN (
      SELECT DISTINCT company, fiscal_year, doc_id FROM doc_headers WHERE trim(status) = ''
    ) USING (company, fiscal_year, doc_id) GROUP BY ALL
  )
  SELECT company, fiscal_year, account, coalesce(ledger_movement, 0) AS ledger_movement, coalesce(report_movement, 0) AS report_movement,
         coalesce(ledger_movement, 0) - coalesce(report_movement, 0) AS net_difference,
         ledger_movement IS NOT NULL AS in_ledger, report_movement IS NOT NULL AS in_report,
         abs(coalesce(ledger_movement, 0) - coalesce(report_movement, 0)) > 10 AS discrepancy
  FROM o FULL OUTER JOIN r USING (company, fiscal_year, account)
)
SELECT 'reconcile_tb_gl' AS "check", company, fiscal_year, count(*) AS compared, count(*) FILTER (discrepancy) AS discrepancies,
       count(*) FILTER (in_tb <> in_gl) AS one_sided, sum(abs(net_difference)) AS difference, count(*) FILTER (discrepancy) = 0 AS passed
FROM reconcile_tb_gl GROUP BY company, fiscal_year
UNION ALL
SELECT 'reconcile_subledger' AS "check", company, fiscal_year, count(*) AS compared, count(*) FILTER (discrepancy) AS discrepancies,
       count(*) FILTER (in_gl <> in_subledger) AS one_sided, sum(abs(net_difference)) AS difference, count(*) FILTER (discrepancy) = 0 AS passed
FROM reconcile_subledger GROUP BY company, fiscal_year
UNION ALL
SELECT 'reconcile_report' AS "check", company, fiscal_year, count(*) AS compared, count(*) FILTER (discrepancy) AS discrepancies,
       count(*) FILTER (in_ledger <> in_report) AS one_sided, sum(abs(net_difference)) AS difference, count(*) FILTER (discrepancy) = 0 AS passed
FROM reconcile_report GROUP BY company, fiscal_year
