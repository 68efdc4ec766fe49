-- Rows, distinct rows, repeats and date range per loaded table.
SELECT 'doc_headers' AS table_name, (SELECT count(*) FROM doc_headers) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM doc_headers)) AS distinct_rows,
       (SELECT count(*) FROM doc_headers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM doc_headers)) AS repeated_rows,
       (SELECT min(posting_date) FROM doc_headers WHERE posting_date <> DATE '1900-01-01') AS first_date,
       (SELECT max(posting_date) FROM doc_headers WHERE posting_date <> DATE '1900-01-01') AS last_date
UNION ALL
SELECT 'doc_lines', (SELECT count(*) FROM doc_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM doc_lines)),
       (SELECT count(*) FROM doc_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM doc_lines)),
       (SELECT min(clearing_date) FROM doc_lines WHERE clearing_date <> DATE '1900-01-01'),
       (SELECT max(clearing_date) FROM doc_lines WHERE clearing_date <> DATE '1900-01-01')
UNION ALL
SELECT 'po_lines', (SELECT count(*) FROM po_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM po_lines)),
       (SELECT count(*) FROM po_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM po_lines)),
       (SELECT min(po_date) FROM po_lines WHERE po_date <> DATE '1900-01-01'),
       (SELECT max(po_date) FROM po_lines WHERE po_date <> DATE '1900-01-01')
UNION ALL
SELECT 'po_history', (SELECT count(*) FROM po_history), (SELECT count(*) FROM (SELECT DISTINCT * FROM po_history)),
       (SELECT count(*) FROM po_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM po_history)),
       (SELECT min(posting_date) FROM po_history WHERE posting_date <> DATE '1900-01-01'),
       (SELECT max(posting_date) FROM po_history WHERE posting_date <> DATE '1900-01-01')
UNION ALL
SELECT 'change_log', (SELECT count(*) FROM change_log), (SELECT count(*) FROM (SELECT DISTINCT * FROM change_log)),
       (SELECT count(*) FROM change_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM change_log)),
       (SELECT min(CAST(changed_at AS DATE)) FROM change_log WHERE CAST(changed_at AS DATE) <> DATE '1900-01-01'),
       (SELECT max(CAST(changed_at AS DATE)) FROM change_log WHERE CAST(changed_at AS DATE) <> DATE '1900-01-01')
UNION ALL
SELECT 'payment_runs', (SELECT count(*) FROM payment_runs), (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_runs)),
       (SELECT count(*) FROM payment_runs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_runs)),
       (SELECT min(run_date) FROM payment_runs WHERE run_date <> DATE '1900-01-01'),
       (SELECT max(run_date) FROM payment_runs WHERE run_date <> DATE '1900-01-01')
