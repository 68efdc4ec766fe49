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
