-- Payables audit summary per document with a supplier line: class, item counts and duplicate test.
WITH cp AS (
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
),
si AS (
WITH l AS (SELECT DISTINCT * FROM doc_lines),
d AS (
  SELECT company, fiscal_year, doc_id, bool_or(po_id IS NOT NULL) AS has_po,
         count(DISTINCT CASE WHEN account_type IN ('K', 'D') THEN partner_id END) > 1 AS several_partners
  FROM l GROUP BY ALL
), h AS (SELECT DISTINCT company, fiscal_year, doc_id, doc_type, posting_date FROM doc_headers WHERE trim(status) = '')
SELECT l.company, l.fiscal_year, l.doc_id, l.line, l.account_type, l.partner_id, h.doc_type, h.posting_date,
       CASE WHEN o THEN 'open' ELSE 'cleared' END AS status,
       CASE WHEN o THEN NULL ELSE l.clearing_doc END AS clearing_doc,
       CASE WHEN o THEN NULL ELSE l.clearing_date END AS clearing_date,
       CASE WHEN l.side = 'H' THEN -l.local_amount ELSE l.local_amount END AS signed_local, d.has_po, d.several_partners
FROM (SELECT *, (trim(clearing_doc) = '' OR clearing_date IS NULL OR clearing_date = DATE '1900-01-01') AS o
      FROM l WHERE account_type IN ('K', 'D')) l
JOIN h USING (company, fiscal_year, doc_id) JOIN d USING (company, fiscal_year, doc_id)
),
pt AS (
WITH l AS (SELECT DISTINCT * FROM doc_lines WHERE account_type IN ('K', 'D')),
h AS (SELECT DISTINCT company, fiscal_year, doc_id, doc_date, posting_date FROM doc_headers WHERE trim(status) = ''),
j AS (
  SELECT l.*, h.doc_date, h.posting_date,
         (trim(clearing_doc) = '' OR clearing_date IS NULL OR clearing_date = DATE '1900-01-01') AS o,
         CASE WHEN baseline_date IS NULL OR baseline_date = DATE '1900-01-01' THEN h.doc_date ELSE baseline_date END AS st
  FROM l JOIN h USING (company, fiscal_year, doc_id)
), d AS (
  SELECT *, CASE WHEN account_type = 'D' AND side = 'H' AND invoice_ref IS NULL THEN st
                 ELSE st + CAST(CASE WHEN term_days_3 <> 0 THEN term_days_3 WHEN term_days_2 <> 0 THEN term_days_2
                                     WHEN term_days_1 <> 0 THEN term_days_1 ELSE 0 END AS INTEGER) END AS due_date
  FROM j
)
SELECT company, fiscal_year, doc_id, line, CAST(due_date AS DATE) AS due_date,
       CAST(due_date - posting_date AS INTEGER) AS planned_days,
       CASE WHEN NOT o THEN CAST(clearing_date - posting_date AS INTEGER) END AS actual_days,
       CASE WHEN NOT o THEN CAST(clearing_date - due_date AS INTEGER) END AS days_late,
       CASE WHEN o THEN NULL WHEN clearing_date < due_date THEN 'early' WHEN clearing_date = due_date THEN 'on_time'
            ELSE 'late' END AS timeliness
FROM d
),
di AS (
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
),
k AS (
  SELECT si.company, si.fiscal_year, si.doc_id, count(*) AS k_lines,
         count(*) FILTER (WHERE si.status = 'open') AS open_lines,
         count(*) FILTER (WHERE pt.timeliness = 'late') AS late_lines
  FROM si LEFT JOIN pt USING (company, fiscal_year, doc_id, line) WHERE si.account_type = 'K' GROUP BY ALL
)
SELECT cp.company, cp.fiscal_year, cp.doc_id, cp.doc_class, cp.rule_id, coalesce(k.k_lines, 0) AS k_lines,
       coalesce(k.open_lines, 0) AS open_lines, coalesce(k.late_lines, 0) AS late_lines, di.test AS duplicate_test
FROM cp LEFT JOIN k USING (company, fiscal_year, doc_id) LEFT JOIN di USING (company, fiscal_year, doc_id)
