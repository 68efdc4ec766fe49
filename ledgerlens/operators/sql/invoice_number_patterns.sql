-- Invoice number shapes per supplier and numbers following another number of the supplier.
WITH l AS (SELECT DISTINCT * FROM doc_lines WHERE account_type = 'K'),
h AS (SELECT DISTINCT company, fiscal_year, doc_id, reference FROM doc_headers
      WHERE trim(status) = '' AND doc_type IN ('KR', 'RE')),
d AS (SELECT company, fiscal_year, doc_id, max(partner_id) AS partner_id FROM l GROUP BY ALL HAVING count(DISTINCT partner_id) = 1),
inv AS (
  SELECT d.*, upper(trim(h.reference)) AS ref,
         regexp_replace(regexp_replace(upper(trim(h.reference)), '\p{L}', 'A', 'g'), '\p{Nd}', 'D', 'g') AS shape,
         TRY_CAST(nullif(regexp_replace(h.reference, '[^0-9]', '', 'g'), '') AS DECIMAL(38, 0)) AS num
  FROM d JOIN h USING (company, fiscal_year, doc_id) WHERE h.reference IS NOT NULL
)
SELECT company, partner_id, shape, count(*) AS invoices,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM inv o WHERE o.company = i.company AND o.partner_id = i.partner_id
                                      AND o.num = i.num - 1)) AS consecutive
FROM inv i GROUP BY ALL
