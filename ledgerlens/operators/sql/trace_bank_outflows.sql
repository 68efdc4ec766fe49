-- Bank credits followed to what they paid: the outflow document's own lines (hop 1) and, through shared
-- clearing keys, the other documents' expense lines (hop 2), each reached line shared 1/n over n keys.
WITH a AS (
  SELECT *, CASE upper(trim(lang)) WHEN 'EN' THEN 0 WHEN 'DE' THEN 1 END AS r FROM accounts WHERE trim(coalesce(account, '')) <> ''
), chart AS (
  SELECT k.company, k.account, k.bank, coalesce(t.description, '') AS text
  FROM (SELECT company, account, bool_or(coalesce(is_bank, false)) AS bank FROM a GROUP BY ALL) k
  LEFT JOIN (SELECT company, account, arg_min(short_text, (r, short_text)) AS description FROM a
             WHERE r IS NOT NULL AND trim(coalesce(short_text, '')) <> '' GROUP BY ALL) t USING (company, account)
), u AS (
  SELECT l.*, coalesce(c.bank, false) AS bank, coalesce(c.text, '') AS text,
         CASE WHEN l.side = 'H' THEN -l.local_amount ELSE l.local_amount END AS s,
         CASE WHEN l.account_type = 'K' THEN 'supplier' WHEN l.account_type = 'D' THEN 'customer'
              WHEN l.account_type = 'M' THEN 'material' WHEN l.account_type = 'A' THEN 'asset'
              WHEN regexp_matches(coalesce(c.text, ''), '(?i)(salar|wage|payroll|lohn|gehalt)') THEN 'payroll'
              ELSE 'ledger' END AS kind
  FROM (SELECT DISTINCT * FROM doc_lines) l
  JOIN (SELECT DISTINCT company, fiscal_year, doc_id FROM doc_headers WHERE trim(status) = '') h USING (company, fiscal_year, doc_id)
  LEFT JOIN chart c ON c.company = l.company AND c.account = l.account
), docs AS (
  SELECT company, fiscal_year, doc_id, sum(local_amount) FILTER (WHERE bank AND side = 'H') AS bank_credit
  FROM u GROUP BY ALL HAVING bool_or(bank AND side = 'H') AND bool_or(NOT bank AND side = 'S')
), first AS (SELECT u.* FROM u JOIN docs USING (company, fiscal_year, doc_id) WHERE NOT u.bank),
hop AS (
  SELECT DISTINCT company, clearing_doc, clearing_date, doc_id AS out_doc, fiscal_year AS out_fy
  FROM first WHERE trim(clearing_doc) <> ''
), partner_docs AS (
  SELECT DISTINCT u.company, u.clearing_doc, u.clearing_date, hop.out_doc, hop.out_fy, u.fiscal_year, u.doc_id
  FROM u JOIN hop ON u.company = hop.company AND u.clearing_doc = hop.clearing_doc
                 AND u.clearing_date IS NOT DISTINCT FROM hop.clearing_date
  WHERE trim(u.clearing_doc) <> '' AND NOT (u.doc_id = hop.out_doc AND u.fiscal_year = hop.out_fy)
), reached AS (
  SELECT p.clearing_doc AS g_doc, p.clearing_date AS g_date, p.out_doc, p.out_fy, u.*
  FROM partner_docs p JOIN u ON u.company = p.company AND u.fiscal_year = p.fiscal_year AND u.doc_id = p.doc_id
  WHERE NOT u.bank AND u.account_type NOT IN ('K', 'D')
), shared AS (
  SELECT *, 1.0 / count(*) OVER (PARTITION BY company, fiscal_year, doc_id, line) AS share FROM reached
), v AS (
  SELECT company, fiscal_year, doc_id, 1 AS hop, kind, s AS value FROM first
  UNION ALL
  SELECT company, out_fy, out_doc, 2, kind, s * share FROM shared
)
SELECT v.company, v.fiscal_year, v.doc_id, v.hop, v.kind, sum(v.value) AS value, d.bank_credit
FROM v JOIN docs d USING (company, fiscal_year, doc_id)
GROUP BY v.company, v.fiscal_year, v.doc_id, v.hop, v.kind, d.bank_credit
