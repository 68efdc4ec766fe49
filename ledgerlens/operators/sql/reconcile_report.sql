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
