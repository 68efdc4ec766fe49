-- Open GR/IR clearing lines at each month end, banded by age since posting.
WITH l AS (SELECT DISTINCT * FROM doc_lines WHERE account = '0000191100'),
h AS (SELECT DISTINCT company, fiscal_year, doc_id, posting_date FROM doc_headers WHERE trim(status) = ''),
d AS (
  SELECT l.*, h.posting_date, (trim(clearing_doc) = '' OR clearing_date IS NULL OR clearing_date = DATE '1900-01-01') AS o,
         CASE WHEN side = 'H' THEN -local_amount ELSE local_amount END AS signed_local
  FROM l JOIN h USING (company, fiscal_year, doc_id)
), e AS (SELECT CAST(last_day(m) AS DATE) AS e FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m))
SELECT e.e AS snapshot_date, company, fiscal_year, doc_id, line, signed_local, CAST(e.e - posting_date AS INTEGER) AS age,
       CASE WHEN e.e - posting_date <= 10 THEN '0-10' WHEN e.e - posting_date <= 20 THEN '11-20'
            WHEN e.e - posting_date <= 30 THEN '21-30' WHEN e.e - posting_date <= 60 THEN '31-60'
            WHEN e.e - posting_date <= 180 THEN '61-180' ELSE 'over 180' END AS band
FROM d JOIN e ON d.posting_date <= e.e AND (d.o OR d.clearing_date > e.e)
