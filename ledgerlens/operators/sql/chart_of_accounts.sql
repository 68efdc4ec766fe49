-- Chart of accounts per company: EN row before DE, smallest short text; bank if any row says so.
WITH a AS (
  SELECT *, CASE upper(trim(lang)) WHEN 'EN' THEN 0 WHEN 'DE' THEN 1 ELSE 2 END AS r
  FROM accounts WHERE trim(coalesce(account, '')) <> ''
), pick AS (
  SELECT company, account,
         arg_min(account_class, (r, short_text IS NULL, short_text, account_class, recon_kind, statement_category, group_account)) AS account_class,
         arg_min(recon_kind, (r, short_text IS NULL, short_text, account_class, recon_kind, statement_category, group_account)) AS recon_kind,
         arg_min(statement_category, (r, short_text IS NULL, short_text, account_class, recon_kind, statement_category, group_account)) AS statement_category,
         arg_min(group_account, (r, short_text IS NULL, short_text, account_class, recon_kind, statement_category, group_account)) AS group_account,
         bool_or(coalesce(is_bank, false)) AS is_bank
  FROM a GROUP BY company, account
), txt AS (
  SELECT company, account, arg_min(short_text, (r, short_text)) AS description
  FROM a WHERE r < 2 AND trim(coalesce(short_text, '')) <> '' GROUP BY company, account
)
SELECT p.company, p.account, t.description, p.account_class, p.recon_kind, p.statement_category,
       p.group_account, p.is_bank, c.currency
FROM pick p LEFT JOIN txt t USING (company, account)
LEFT JOIN (SELECT company, min(currency) AS currency FROM companies GROUP BY company) c USING (company)
