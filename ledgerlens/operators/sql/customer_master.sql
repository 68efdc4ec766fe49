-- Customers with their orders, deliveries, bills and posted items since 2022.
WITH a AS (
  SELECT customer_id AS partner_id, kind, created_on AS d FROM sales_items
  WHERE created_on >= DATE '2022-01-01' AND kind IN ('order', 'delivery', 'bill')
  UNION ALL
  SELECT l.partner_id, 'item', h.posting_date FROM doc_lines l JOIN doc_headers h USING (company, fiscal_year, doc_id)
  WHERE l.account_type = 'D' AND trim(h.status) = '' AND h.posting_date >= DATE '2022-01-01'
), s AS (
  SELECT partner_id, bool_or(kind = 'order') AS o, bool_or(kind = 'delivery') AS d, bool_or(kind = 'bill') AS b,
         bool_or(kind = 'item') AS i, max(d) AS last_activity
  FROM a GROUP BY ALL
)
SELECT p.partner_id, name, account_group, country, coalesce(o, false) AS has_order, coalesce(s.d, false) AS has_delivery,
       coalesce(b, false) AS has_bill, coalesce(i, false) AS has_item, last_activity IS NOT NULL AS active, last_activity
FROM partners p LEFT JOIN s USING (partner_id) WHERE partner_kind = 'C'
