-- Per posted document: weekend entry, other month, single account, automatic clearing text.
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
