-- Keys of the header and line extracts held by more than one row.
SELECT 'doc_headers' AS table_name, company, fiscal_year, doc_id, CAST(NULL AS INTEGER) AS line, count(*) AS rows,
       count(DISTINCT doc_headers) AS distinct_rows
FROM doc_headers GROUP BY company, fiscal_year, doc_id HAVING count(*) > 1
UNION ALL
SELECT 'doc_lines', company, fiscal_year, doc_id, line, count(*), count(DISTINCT doc_lines)
FROM doc_lines GROUP BY company, fiscal_year, doc_id, line HAVING count(*) > 1
