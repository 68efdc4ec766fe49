-- Posted accounts that are unmapped, ambiguous or without a statement category.
WITH u AS (SELECT trim(company) AS company, trim(account) AS account, count(*) AS lines FROM doc_lines GROUP BY ALL),
m AS (SELECT trim(company) AS company, trim(account) AS account, count(*) AS n,
             count(DISTINCT statement_category) AS cats, count(statement_category) AS nn FROM accounts GROUP BY ALL)
SELECT u.company, u.account, 'unmapped' AS problem, u.lines FROM u LEFT JOIN m USING (company, account) WHERE m.n IS NULL
UNION ALL SELECT u.company, u.account, 'ambiguous', u.lines FROM u JOIN m USING (company, account) WHERE m.cats > 1
UNION ALL SELECT u.company, u.account, 'null_category', u.lines FROM u JOIN m USING (company, account) WHERE m.nn = 0
