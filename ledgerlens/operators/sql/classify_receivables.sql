-- Receivables item classes by the first matching rule on the document's posting pattern.
WITH l AS (SELECT DISTINCT * FROM doc_lines),
h AS (SELECT DISTINCT company, fiscal_year, doc_id, origin FROM doc_headers WHERE trim(status) = ''),
acc AS (SELECT company, fiscal_year, doc_id, side, account, sum(local_amount) AS s FROM l GROUP BY ALL),
typ AS (SELECT company, fiscal_year, doc_id, side, account_type, sum(local_amount) AS s FROM l GROUP BY ALL),
par AS (SELECT company, fiscal_year, doc_id, side, partner_id, sum(local_amount) AS s FROM l WHERE partner_id IS NOT NULL GROUP BY ALL),
fa AS (SELECT company, fiscal_year, doc_id, side, arg_min(account, (-s, account)) AS acc FROM acc GROUP BY ALL),
ft AS (SELECT company, fiscal_year, doc_id, side, arg_min(account_type, (-s, account_type)) AS typ FROM typ GROUP BY ALL),
fp AS (SELECT company, fiscal_year, doc_id, side, arg_min(partner_id, (-s, partner_id)) AS par FROM par GROUP BY ALL),
sides AS (SELECT * FROM fa JOIN ft USING (company, fiscal_year, doc_id, side) LEFT JOIN fp USING (company, fiscal_year, doc_id, side)),
chart AS (
  SELECT company, account, bool_or(coalesce(is_bank, false)) AS bank,
         arg_min(upper(trim(account_class)), (CASE upper(trim(lang)) WHEN 'EN' THEN 0 WHEN 'DE' THEN 1 ELSE 2 END,
                 short_text IS NULL, short_text, account_class, recon_kind, statement_category, group_account)) AS cls
  FROM accounts WHERE trim(coalesce(account, '')) <> '' GROUP BY ALL
), bl AS (
  SELECT l.company, l.fiscal_year, l.doc_id, bool_or(l.side = 'H' AND coalesce(c.bank, false)) AS credit_bank,
         bool_or(l.side = 'S' AND coalesce(c.bank, false)) AS debit_bank
  FROM l LEFT JOIN chart c USING (company, account) GROUP BY ALL
), i AS (
  SELECT l.company, l.fiscal_year, l.doc_id, l.line, l.side, l.partner_id, coalesce(l.net_flag, false) AS net,
         coalesce(l.clearing_doc = l.doc_id, false) AS self_, coalesce(upper(trim(h.origin)) = 'VBRK', false) AS billing,
         ds.acc IS NOT NULL AS dp, coalesce(ds.typ = 'D', false) AS d_cust, coalesce(cd.bank, false) AS d_bank_acc,
         coalesce(ds.typ = 'S', false) OR coalesce(cd.cls = 'PL', false) AS d_glish,
         cs.acc IS NOT NULL AS cp, coalesce(cs.typ = 'D', false) AS c_cust, coalesce(cc.bank, false) AS c_bank_acc,
         coalesce(cs.typ = 'S', false) OR coalesce(cc.cls = 'PL', false) AS c_glish,
         cs.typ AS c_typ, cs.par AS c_par, bl.credit_bank, bl.debit_bank
  FROM l JOIN h USING (company, fiscal_year, doc_id) JOIN bl USING (company, fiscal_year, doc_id)
  LEFT JOIN sides ds ON ds.company = l.company AND ds.fiscal_year = l.fiscal_year AND ds.doc_id = l.doc_id AND ds.side = 'S'
  LEFT JOIN sides cs ON cs.company = l.company AND cs.fiscal_year = l.fiscal_year AND cs.doc_id = l.doc_id AND cs.side = 'H'
  LEFT JOIN chart cd ON cd.company = l.company AND cd.account = ds.acc
  LEFT JOIN chart cc ON cc.company = l.company AND cc.account = cs.acc
  WHERE l.account_type = 'D'
), r AS (
  SELECT *, dp AND d_cust AS dc, dp AND d_bank_acc AS db, dp AND NOT d_bank_acc AND d_glish AS dg,
            cp AND c_cust AS cc_, cp AND c_bank_acc AS cb, cp AND NOT c_bank_acc AND c_glish AS cg
  FROM i
), c AS (
  SELECT company, fiscal_year, doc_id, line, CASE
    WHEN cc_ AND dg AND self_ AND NOT billing AND NOT net THEN 1
    WHEN dc AND coalesce(c_typ = 'K', false) AND (c_par IS NULL OR c_par = partner_id) THEN 2
    WHEN cg AND dc AND NOT self_ AND billing AND NOT net THEN 3
    WHEN side = 'S' AND NOT coalesce(credit_bank, false) AND NOT self_ AND billing AND NOT net THEN 4
    WHEN dg AND cc_ AND NOT self_ AND billing AND NOT net THEN 5
    WHEN side = 'H' AND NOT coalesce(debit_bank, false) AND NOT self_ AND billing AND NOT net THEN 6
    WHEN cc_ AND (db OR net) AND NOT billing THEN 7
    WHEN (cb OR net) AND dc AND NOT billing THEN 8
    WHEN cg AND dc AND NOT self_ AND NOT net THEN 9
    WHEN dg AND cc_ AND NOT self_ AND NOT net THEN 10
    ELSE 11 END AS rule_id
  FROM r
)
SELECT company, fiscal_year, doc_id, line,
       CASE WHEN rule_id IN (3, 4, 9) THEN 'invoice' WHEN rule_id IN (5, 6, 10) THEN 'credit_note'
            WHEN rule_id = 7 THEN 'payment' WHEN rule_id = 8 THEN 'payment_cancellation' ELSE 'other' END AS item_class,
       rule_id
FROM c
