-- One description per account: first non-blank EN text, else DE; smallest text within a language.
WITH a AS (
  SELECT *, CASE upper(trim(lang)) WHEN 'EN' THEN 0 WHEN 'DE' THEN 1 END AS r
  FROM accounts WHERE trim(coalesce(account, '')) <> ''
), txt AS (
  SELECT company, account, arg_min(short_text, (r, short_text)) AS description,
         arg_min(upper(trim(lang)), (r, short_text)) AS language
  FROM a WHERE r IS NOT NULL AND trim(coalesce(short_text, '')) <> '' GROUP BY company, account
)
SELECT k.company, k.account, t.description, t.language
FROM (SELECT DISTINCT company, account FROM a) k LEFT JOIN txt t USING (company, account)
