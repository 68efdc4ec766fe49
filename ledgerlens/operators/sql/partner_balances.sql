-- Supplier and customer balances per period with carry-forward.
WITH l AS (SELECT DISTINCT * FROM doc_lines WHERE account_type IN ('K', 'D') AND partner_id IS NOT NULL),
h AS (SELECT DISTINCT company, fiscal_year, doc_id, period FROM doc_headers WHERE trim(status) = ''),
a AS (
  SELECT l.company, l.partner_id, l.account_type, l.fiscal_year, h.period,
         coalesce(sum(CASE WHEN side = 'S' THEN local_amount END), 0) AS debit,
         coalesce(sum(CASE WHEN side = 'H' THEN local_amount END), 0) AS credit
  FROM l JOIN h USING (company, fiscal_year, doc_id) GROUP BY ALL
)
SELECT *, sum(debit - credit) OVER (PARTITION BY company, partner_id, account_type ORDER BY fiscal_year, period
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM a
