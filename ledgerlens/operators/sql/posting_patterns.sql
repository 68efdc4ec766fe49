-- Per document side: distinct attribute values ordered by summed amount (descending), then value.
WITH l AS (SELECT DISTINCT * FROM doc_lines),
v AS (
  SELECT company, fiscal_year, doc_id, side, 'a' AS attr, account AS val, local_amount FROM l
  UNION ALL SELECT company, fiscal_year, doc_id, side, 't', account_type, local_amount FROM l
  UNION ALL SELECT company, fiscal_year, doc_id, side, 'p', partner_id, local_amount FROM l
  UNION ALL SELECT company, fiscal_year, doc_id, side, 'c', cost_centre, local_amount FROM l
), s AS (
  SELECT company, fiscal_year, doc_id, side, attr, val, sum(local_amount) AS amt FROM v WHERE val IS NOT NULL GROUP BY ALL
), lists AS (
  SELECT company, fiscal_year, doc_id, side,
         coalesce(list(val ORDER BY amt DESC, val) FILTER (WHERE attr = 'a'), []) AS accounts,
         coalesce(list(val ORDER BY amt DESC, val) FILTER (WHERE attr = 't'), []) AS account_types,
         coalesce(list(val ORDER BY amt DESC, val) FILTER (WHERE attr = 'p'), []) AS partners,
         coalesce(list(val ORDER BY amt DESC, val) FILTER (WHERE attr = 'c'), []) AS cost_centres
  FROM s GROUP BY ALL
)
SELECT t.company, t.fiscal_year, t.doc_id, t.side, coalesce(accounts, []) AS accounts,
       coalesce(account_types, []) AS account_types, coalesce(partners, []) AS partners,
       coalesce(cost_centres, []) AS cost_centres, t.amount
FROM (SELECT company, fiscal_year, doc_id, side, sum(local_amount) AS amount FROM l GROUP BY ALL) t
LEFT JOIN lists USING (company, fiscal_year, doc_id, side)
