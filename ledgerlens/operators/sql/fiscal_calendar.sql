-- Fiscal year, period and quarter from the company's variant (K4 calendar, V3 April start).
WITH h AS (SELECT DISTINCT company, fiscal_year, doc_id, period, posting_date FROM doc_headers),
j AS (
  SELECT h.*, upper(trim(c.fiscal_variant)) AS v,
         CASE upper(trim(c.fiscal_variant)) WHEN 'K4' THEN month(posting_date)
              WHEN 'V3' THEN ((month(posting_date) + 8) % 12) + 1 END AS cp,
         CASE upper(trim(c.fiscal_variant)) WHEN 'K4' THEN year(posting_date)
              WHEN 'V3' THEN CASE WHEN month(posting_date) >= 4 THEN year(posting_date) ELSE year(posting_date) - 1 END END AS cy
  FROM h LEFT JOIN companies c USING (company)
)
SELECT company, fiscal_year, doc_id, posting_date, cy AS calc_fiscal_year, cp AS calc_period,
       CAST(ceil(cp / 3.0) AS INTEGER) AS calc_quarter, period >= 13 AS is_adjustment,
       CASE WHEN cp IS NULL THEN NULL ELSE (period < 13 AND (cp <> period OR cy <> fiscal_year)) END AS mismatch
FROM j
