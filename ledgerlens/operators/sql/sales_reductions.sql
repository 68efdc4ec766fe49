-- Gross sales, reductions, net sales and cost per customer and year, customers filled from the document.
WITH cat AS (
  SELECT company, account,
         arg_min(statement_category, (CASE upper(trim(lang)) WHEN 'EN' THEN 0 WHEN 'DE' THEN 1 ELSE 2 END,
                 short_text IS NULL, short_text, account_class, recon_kind, statement_category, group_account)) AS sc
  FROM accounts WHERE trim(coalesce(account, '')) <> '' GROUP BY ALL
), l AS (
  SELECT l.*, coalesce(cat.sc, 'UNMAPPED') AS c, CASE WHEN l.side = 'H' THEN -l.local_amount ELSE l.local_amount END AS a
  FROM (SELECT DISTINCT * FROM doc_lines) l
  JOIN (SELECT DISTINCT company, fiscal_year, doc_id FROM doc_headers WHERE trim(status) = '') h USING (company, fiscal_year, doc_id)
  LEFT JOIN cat ON cat.company = l.company AND cat.account = l.account
), d AS (
  SELECT company, fiscal_year, doc_id, arg_min(partner_id, line) FILTER (WHERE account_type = 'D' AND partner_id IS NOT NULL) AS first_customer,
         count(DISTINCT partner_id) FILTER (WHERE account_type = 'D') > 1 AS several
  FROM l GROUP BY ALL
), x AS (
  SELECT l.*, CASE WHEN l.account_type = 'D' THEN l.partner_id ELSE d.first_customer END AS customer, d.several
  FROM l JOIN d USING (company, fiscal_year, doc_id)
), t AS (
  SELECT company, customer, fiscal_year, -coalesce(sum(a) FILTER (WHERE c = 'REV'), 0) AS gross_sales,
         -coalesce(sum(a) FILTER (WHERE c = 'RED'), 0) AS reductions, coalesce(sum(a) FILTER (WHERE c = 'COGS'), 0) AS cost,
         count(DISTINCT (fiscal_year, doc_id)) FILTER (WHERE several) AS shared_documents
  FROM x WHERE customer IS NOT NULL GROUP BY ALL
)
SELECT company, customer, fiscal_year, gross_sales, reductions, gross_sales + reductions AS net_sales, cost, shared_documents FROM t
