-- Supplier invoices agreeing with another invoice under one of six tests; lowest test names the case.
WITH l AS (SELECT DISTINCT * FROM doc_lines WHERE account_type = 'K'),
h AS (SELECT DISTINCT company, fiscal_year, doc_id, doc_type, doc_date, reference FROM doc_headers
      WHERE trim(status) = '' AND doc_type IN ('KR', 'RE')),
d AS (
  SELECT company, fiscal_year, doc_id, max(partner_id) AS partner_id, sum(local_amount) AS amount
  FROM l GROUP BY ALL HAVING count(DISTINCT partner_id) = 1
), inv AS (
  SELECT d.*, upper(trim(h.reference)) AS reference, h.doc_date AS dt,
         nullif(upper(regexp_replace(p.name, '[^\p{L}\p{Nd}]', '', 'g')), '') AS nm
  FROM d JOIN h USING (company, fiscal_year, doc_id)
  LEFT JOIN partners p ON p.partner_id = d.partner_id
), t AS (
  SELECT i.*,
    (SELECT count(*) FROM inv o WHERE o.company = i.company AND o.partner_id = i.partner_id AND o.dt = i.dt AND o.amount = i.amount AND o.reference = i.reference AND (o.fiscal_year, o.doc_id) <> (i.fiscal_year, i.doc_id)) AS t1,
    (SELECT count(*) FROM inv o WHERE o.company = i.company AND o.dt = i.dt AND o.amount = i.amount AND o.reference = i.reference AND (o.fiscal_year, o.doc_id) <> (i.fiscal_year, i.doc_id)) AS t2,
    (SELECT count(*) FROM inv o WHERE o.company = i.company AND o.partner_id = i.partner_id AND o.amount = i.amount AND o.reference = i.reference AND (o.fiscal_year, o.doc_id) <> (i.fiscal_year, i.doc_id)) AS t3,
    (SELECT count(*) FROM inv o WHERE o.company = i.company AND o.partner_id = i.partner_id AND o.dt = i.dt AND o.reference = i.reference AND (o.fiscal_year, o.doc_id) <> (i.fiscal_year, i.doc_id)) AS t4,
    (SELECT count(*) FROM inv o WHERE o.company = i.company AND o.partner_id = i.partner_id AND o.dt = i.dt AND o.amount = i.amount AND (o.fiscal_year, o.doc_id) <> (i.fiscal_year, i.doc_id)) AS t5,
    (SELECT count(*) FROM inv o WHERE o.company = i.company AND o.nm = i.nm AND o.amount = i.amount AND o.reference = i.reference AND (o.fiscal_year, o.doc_id) <> (i.fiscal_year, i.doc_id)) AS t6
  FROM inv i
)
SELECT company, fiscal_year, doc_id, partner_id, amount, reference,
       CASE WHEN t1 > 0 THEN 1 WHEN t2 > 0 THEN 2 WHEN t3 > 0 THEN 3 WHEN t4 > 0 THEN 4 WHEN t5 > 0 THEN 5 ELSE 6 END AS test,
       CASE WHEN t1 > 0 THEN t1 WHEN t2 > 0 THEN t2 WHEN t3 > 0 THEN t3 WHEN t4 > 0 THEN t4 WHEN t5 > 0 THEN t5 ELSE t6 END AS matches
FROM t WHERE t1 + t2 + t3 + t4 + t5 + t6 > 0
