-- Lines of documents debiting the debit set and crediting the credit set, partner filled.
WITH l AS (SELECT DISTINCT * FROM doc_lines),
d AS (
  SELECT company, fiscal_year, doc_id,
         arg_min(partner_id, line) FILTER (WHERE partner_id IS NOT NULL) AS partner_filled
  FROM l GROUP BY ALL
  HAVING bool_or(side = 'S' AND account IN ('0000160000', '0000160100'))
     AND bool_or(side = 'H' AND account IN ('0000113100', '0000113101'))
)
SELECT l.company, l.fiscal_year, l.doc_id, l.line, l.account, l.side, l.local_amount, d.partner_filled
FROM l JOIN d USING (company, fiscal_year, doc_id)
