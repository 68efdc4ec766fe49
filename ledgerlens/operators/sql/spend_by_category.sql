-- Expense lines of supplier invoices before tax by account and category, with foreign spend.
WITH l AS (SELECT DISTINCT * FROM doc_lines),
h AS (SELECT DISTINCT company, fiscal_year, doc_id FROM doc_headers WHERE trim(status) = '' AND doc_type IN ('KR', 'RE', 'KG')),
d AS (SELECT l.* FROM l JOIN h USING (company, fiscal_year, doc_id)),
s AS (SELECT company, fiscal_year, doc_id, arg_min(partner_id, line) AS supplier FROM d WHERE account_type = 'K' GROUP BY ALL),
cat AS (
  SELECT company, account,
         arg_min(statement_category, (CASE upper(trim(lang)) WHEN 'EN' THEN 0 WHEN 'DE' THEN 1 ELSE 2 END,
                 short_text IS NULL, short_text, account_class, recon_kind, statement_category, group_account)) AS sc
  FROM accounts WHERE trim(coalesce(account, '')) <> '' GROUP BY ALL
), x AS (
  SELECT d.*, coalesce(cat.sc, 'UNMAPPED') AS category,
         CASE WHEN d.side = 'H' THEN -d.local_amount ELSE d.local_amount END AS amt,
         coalesce(p.country <> c.country, false) AS foreign_
  FROM d LEFT JOIN s USING (company, fiscal_year, doc_id)
  LEFT JOIN partners p ON p.partner_id = s.supplier
  LEFT JOIN companies c ON c.company = d.company
  LEFT JOIN cat ON cat.company = d.company AND cat.account = d.account
  WHERE d.account_type <> 'K' AND d.account <> '0000154000'
)
SELECT company, fiscal_year, account, category, sum(amt) AS spend, coalesce(sum(amt) FILTER (WHERE foreign_), 0) AS foreign_spend
FROM x GROUP BY ALL
