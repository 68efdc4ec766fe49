-- Pairs of supplier documents with one reference, amounts within 1 and similar, unequal names.
WITH l AS (SELECT DISTINCT * FROM doc_lines WHERE account_type = 'K'),
h AS (SELECT DISTINCT company, fiscal_year, doc_id, reference FROM doc_headers WHERE trim(status) = '' AND doc_type IN ('KR', 'RE', 'KG')),
d AS (SELECT company, fiscal_year, doc_id, max(partner_id) AS partner_id, sum(local_amount) AS amount
      FROM l GROUP BY ALL HAVING count(DISTINCT partner_id) = 1),
inv AS (SELECT d.*, upper(trim(h.reference)) AS ref, nullif(upper(regexp_replace(p.name, '[^\p{L}\p{Nd}]', '', 'g')), '') AS nm
        FROM d JOIN h USING (company, fiscal_year, doc_id) LEFT JOIN partners p ON p.partner_id = d.partner_id
        WHERE h.reference IS NOT NULL)
SELECT a.company, a.doc_id AS doc_a, b.doc_id AS doc_b, a.partner_id AS partner_a, b.partner_id AS partner_b,
       jaro_winkler_similarity(a.nm, b.nm) AS similarity
FROM inv a JOIN inv b ON a.company = b.company AND a.ref = b.ref AND a.doc_id < b.doc_id AND a.partner_id <> b.partner_id
                      AND abs(a.amount - b.amount) <= 1
WHERE jaro_winkler_similarity(a.nm, b.nm) > 0.92 AND jaro_winkler_similarity(a.nm, b.nm) < 1
