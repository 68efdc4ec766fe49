-- Ledger audit summary: each journal line with its document's manual flag and risk flags.
WITH jl AS (
WITH r AS (
  SELECT upper(trim(from_currency)) AS cur,
         CAST(strptime(CAST(99999999 - CAST(valid_from_inv AS INTEGER) AS VARCHAR), '%Y%m%d') AS DATE) AS vf,
         arg_min(CASE WHEN rate < 0 THEN 1.0 / abs(CAST(rate AS DOUBLE)) ELSE CAST(rate AS DOUBLE) END
                 * coalesce(to_factor, 1) / coalesce(from_factor, 1),
                 (rate, coalesce(from_factor, 1), coalesce(to_factor, 1))) AS mult
  FROM fx_rates WHERE upper(trim(rate_type)) = 'M' AND upper(trim(to_currency)) = 'EUR' AND rate <> 0
  GROUP BY ALL
), l AS (
  SELECT l.*, h.period, h.doc_type, h.posting_date, h.entry_date, h.user_id, h.tcode, upper(trim(c.currency)) AS cur,
         CASE WHEN l.side = 'H' THEN -1 ELSE 1 END AS sg
  FROM (SELECT DISTINCT * FROM doc_lines) l
  JOIN (SELECT DISTINCT * FROM doc_headers WHERE trim(status) = '') h USING (company, fiscal_year, doc_id)
  JOIN companies c ON c.company = l.company AND c.productive
  WHERE h.posting_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
), j AS (SELECT l.*, r.mult FROM l ASOF LEFT JOIN r ON l.cur = r.cur AND l.posting_date >= r.vf)
SELECT j.company, j.fiscal_year, j.doc_id, j.line, j.account, j.account_type, j.partner_id, j.period, j.doc_type,
       j.posting_date, j.entry_date, j.user_id, j.tcode,
       CASE WHEN trim(j.clearing_doc) = '' THEN NULL ELSE j.clearing_doc END AS clearing_doc,
       CASE WHEN j.clearing_date = DATE '1900-01-01' THEN NULL ELSE j.clearing_date END AS clearing_date,
       j.sg * j.local_amount AS signed_local, j.sg * j.doc_amount AS signed_doc,
       j.sg * round(j.local_amount * pow(10, 2 - coalesce(cu.decimals, 2))
                    * CASE WHEN j.cur = 'EUR' THEN 1.0 ELSE coalesce(j.mult, 1.0) END, 4) AS signed_eur
FROM j LEFT JOIN currencies cu ON upper(trim(cu.currency)) = j.cur
),
mj AS (
SELECT company, fiscal_year, doc_id, doc_type, upper(trim(user_id)) AS user_id, tcode,
       coalesce(upper(trim(origin)) = 'BKPF', false)
       AND trim(coalesce(batch, '')) = ''
       AND coalesce(regexp_full_match(upper(trim(user_id)), 'U[0-9]{4}'), false)
       AND coalesce(upper(trim(tcode)) IN ('FB01','FB50','FB60','FB65','FB70','FB75','F-02','F-43','F-04','FB05','FB08'), false)
       AND NOT coalesce(upper(trim(tcode)) IN ('FF67','FEBAN'), false) AS is_manual
FROM (SELECT DISTINCT * FROM doc_headers) WHERE trim(status) = ''
),
rf AS (
WITH l AS (SELECT DISTINCT * FROM doc_lines), h AS (SELECT DISTINCT * FROM doc_headers WHERE trim(status) = '')
SELECT l.company, l.fiscal_year, l.doc_id,
       dayofweek(any_value(h.entry_date)) IN (0, 6) AS weekend_entry,
       (year(any_value(h.entry_date)) <> year(any_value(h.posting_date)) OR month(any_value(h.entry_date)) <> month(any_value(h.posting_date))) AS other_month,
       count(DISTINCT l.account) = 1 AS single_account,
       (coalesce(bool_or(contains(lower(l.item_text), 'clearing automatic')), false)
        OR coalesce(contains(lower(any_value(h.header_text)), 'clearing automatic'), false)) AS auto_clearing_text,
       count(*) AS lines
FROM l JOIN h USING (company, fiscal_year, doc_id)
GROUP BY l.company, l.fiscal_year, l.doc_id
)
SELECT jl.company, jl.fiscal_year, jl.doc_id, jl.line, jl.signed_local, jl.signed_eur, mj.is_manual,
       rf.weekend_entry, rf.other_month, rf.single_account, rf.auto_clearing_text
FROM jl LEFT JOIN mj USING (company, fiscal_year, doc_id) LEFT JOIN rf USING (company, fiscal_year, doc_id)
