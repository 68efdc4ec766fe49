-- Balances in EUR by group account: 17 amounts a row, each at the rate of its own day.
WITH r AS (
  SELECT upper(trim(from_currency)) AS cur,
         CAST(strptime(CAST(99999999 - CAST(valid_from_inv AS INTEGER) AS VARCHAR), '%Y%m%d') AS DATE) AS vf,
         arg_min(CASE WHEN rate < 0 THEN 1.0 / abs(CAST(rate AS DOUBLE)) ELSE CAST(rate AS DOUBLE) END
                 * coalesce(to_factor, 1) / coalesce(from_factor, 1),
                 (rate, coalesce(from_factor, 1), coalesce(to_factor, 1))) AS mult
  FROM fx_rates WHERE upper(trim(rate_type)) = 'M' AND upper(trim(to_currency)) = 'EUR' AND rate <> 0
  GROUP BY ALL
), long AS (
  UNPIVOT (SELECT * FROM ledger_totals WHERE ledger = '00')
  ON opening, p01, p02, p03, p04, p05, p06, p07, p08, p09, p10, p11, p12, p13, p14, p15, p16 INTO NAME period VALUE amount
), dated AS (
  SELECT l.*, CAST(make_date(fiscal_year, CASE WHEN fiscal_variant = 'V3' THEN 4 ELSE 1 END, 1)
              + to_months(CASE WHEN period = 'opening' THEN 0 ELSE least(CAST(substr(period, 2) AS INTEGER), 12) END)
              - INTERVAL 1 DAY AS DATE) AS day
  FROM long l LEFT JOIN companies c USING (company)
), priced AS (
  SELECT d.*, d.currency <> 'EUR' AND r.mult IS NULL AND amount <> 0 AS missing,
         round(amount * pow(10, 2 - coalesce(cu.decimals, 2))
               * CASE WHEN d.currency = 'EUR' THEN 1.0 ELSE coalesce(r.mult, 1.0) END, 4) AS eur
  FROM dated d ASOF LEFT JOIN r ON d.currency = r.cur AND d.day >= r.vf LEFT JOIN currencies cu ON cu.currency = d.currency
), chart AS (
  SELECT company, account, arg_min(group_account, (CASE lang WHEN 'EN' THEN 0 WHEN 'DE' THEN 1 ELSE 2 END, short_text IS NULL,
         short_text, account_class, recon_kind, statement_category, group_account)) AS group_account
  FROM accounts WHERE trim(account) <> '' GROUP BY ALL
), summed AS (
  SELECT coalesce(nullif(trim(group_account), ''), 'UNMAPPED') AS group_account, company, fiscal_year,
         coalesce(sum(eur) FILTER (period = 'opening'), 0) AS opening_eur,
         coalesce(sum(eur) FILTER (period <> 'opening' AND side = 'S'), 0) AS debit_eur,
         -coalesce(sum(eur) FILTER (period <> 'opening' AND side = 'H'), 0) AS credit_eur, bool_or(missing) AS rate_missing
  FROM priced LEFT JOIN chart USING (company, account) GROUP BY ALL
), closed AS (SELECT *, opening_eur + debit_eur - credit_eur AS closing_eur FROM summed)
SELECT c.*, p.closing_eur - c.opening_eur AS translation_gap
FROM closed c LEFT JOIN closed p ON p.group_account = c.group_account AND p.company = c.company AND p.fiscal_year = c.fiscal_year - 1
