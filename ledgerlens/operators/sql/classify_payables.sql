-- Payables document classes by the first matching rule on the first elements of each side's pattern.
WITH l AS (SELECT DISTINCT * FROM doc_lines),
h AS (SELECT DISTINCT company, fiscal_year, doc_id, origin, doc_type FROM doc_headers WHERE trim(status) = ''),
kd AS (SELECT company, fiscal_year, doc_id, bool_or(account_type = 'K' AND clearing_doc = doc_id) AS self_cleared
       FROM l GROUP BY ALL HAVING bool_or(account_type = 'K')),
acc AS (SELECT company, fiscal_year, doc_id, side, account, sum(local_amount) AS s, bool_or(coalesce(net_flag, false)) AS net FROM l GROUP BY ALL),
typ AS (SELECT company, fiscal_year, doc_id, side, account_type, sum(local_amount) AS s FROM l GROUP BY ALL),
par AS (SELECT company, fiscal_year, doc_id, side, partner_id, sum(local_amount) AS s FROM l WHERE partner_id IS NOT NULL GROUP BY ALL),
fa AS (SELECT company, fiscal_year, doc_id, side, arg_min(account, (-s, account)) AS acc, arg_min(net, (-s, account)) AS net FROM acc GROUP BY ALL),
ft AS (SELECT company, fiscal_year, doc_id, side, arg_min(account_type, (-s, account_type)) AS typ FROM typ GROUP BY ALL),
fp AS (SELECT company, fiscal_year, doc_id, side, arg_min(partner_id, (-s, partner_id)) AS par FROM par GROUP BY ALL),
sides AS (SELECT * FROM fa JOIN ft USING (company, fiscal_year, doc_id, side) LEFT JOIN fp USING (company, fiscal_year, doc_id, side)),
chart AS (SELECT company, account, bool_or(coalesce(is_bank, false)) AS bank FROM accounts WHERE trim(coalesce(account, '')) <> '' GROUP BY ALL),
d AS (
  SELECT kd.company, kd.fiscal_year, kd.doc_id, kd.self_cleared, coalesce(upper(trim(h.origin)) = 'RMRP', false) AS logistics,
         EXISTS (SELECT 1 FROM payment_runs p WHERE NOT p.proposal AND p.company = kd.company AND p.doc_id = kd.doc_id) AS run,
         ds.acc IS NOT NULL AS dp, coalesce(ds.typ = 'K', false) AS dk, coalesce(cd.bank, false) OR coalesce(ds.net, false) AS db,
         cs.acc IS NOT NULL AS cp, coalesce(cs.typ = 'K', false) AS ck, coalesce(cc.bank, false) OR coalesce(cs.net, false) AS cb,
         cs.par AS c_par
  FROM kd JOIN h USING (company, fiscal_year, doc_id)
  LEFT JOIN sides ds ON ds.company = kd.company AND ds.fiscal_year = kd.fiscal_year AND ds.doc_id = kd.doc_id AND ds.side = 'S'
  LEFT JOIN sides cs ON cs.company = kd.company AND cs.fiscal_year = kd.fiscal_year AND cs.doc_id = kd.doc_id AND cs.side = 'H'
  LEFT JOIN chart cd ON cd.company = kd.company AND cd.account = ds.acc
  LEFT JOIN chart cc ON cc.company = kd.company AND cc.account = cs.acc
), r AS (
  SELECT *, dp AND dk AS d_sup, dp AND db AS d_bank, dp AND NOT dk AND NOT db AS d_cost,
            cp AND ck AS c_sup, cp AND cb AS c_bank, cp AND NOT ck AND NOT cb AS c_cost
  FROM d
), c AS (
  SELECT company, fiscal_year, doc_id, CASE
    WHEN d_sup AND c_cost AND self_cleared AND NOT logistics THEN 1
    WHEN c_sup AND c_par IS NULL THEN 2
    WHEN d_cost AND c_sup AND logistics AND NOT self_cleared THEN 3
    WHEN d_sup AND c_cost AND logistics AND NOT self_cleared THEN 4
    WHEN d_sup AND c_bank AND run AND NOT logistics THEN 5
    WHEN d_bank AND c_sup AND run AND NOT logistics THEN 6
    WHEN d_cost AND c_sup AND NOT self_cleared THEN 7
    WHEN d_sup AND c_cost AND NOT self_cleared THEN 8
    WHEN d_sup AND c_bank AND NOT logistics THEN 9
    WHEN d_bank AND c_sup AND NOT logistics THEN 10
    WHEN d_cost AND c_sup THEN 11
    WHEN d_sup AND c_cost THEN 12
    ELSE 13 END AS rule_id
  FROM r
)
SELECT company, fiscal_year, doc_id,
       CASE WHEN rule_id IN (3, 7, 11) THEN 'invoice' WHEN rule_id IN (4, 8, 12) THEN 'invoice_cancellation'
            WHEN rule_id IN (5, 9) THEN 'payment' WHEN rule_id IN (6, 10) THEN 'payment_cancellation'
            ELSE 'other' END AS doc_class, rule_id
FROM c
