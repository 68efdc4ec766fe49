-- Open items at each month end 2022-01..2024-12 with 13-band ages; items never open appear once.
WITH l AS (SELECT DISTINCT * FROM doc_lines WHERE account_type IN ('K', 'D')),
h AS (SELECT DISTINCT company, fiscal_year, doc_id, doc_date, posting_date FROM doc_headers WHERE trim(status) = ''),
j AS (
  SELECT l.*, h.posting_date,
         (trim(clearing_doc) = '' OR clearing_date IS NULL OR clearing_date = DATE '1900-01-01') AS o,
         CASE WHEN baseline_date IS NULL OR baseline_date = DATE '1900-01-01' THEN h.doc_date ELSE baseline_date END AS st
  FROM l JOIN h USING (company, fiscal_year, doc_id)
), d AS (
  SELECT *, CAST(CASE WHEN account_type = 'D' AND side = 'H' AND invoice_ref IS NULL THEN st
                 ELSE st + CAST(CASE WHEN term_days_3 <> 0 THEN term_days_3 WHEN term_days_2 <> 0 THEN term_days_2
                                     WHEN term_days_1 <> 0 THEN term_days_1 ELSE 0 END AS INTEGER) END AS DATE) AS due_date,
         CASE WHEN side = 'H' THEN -local_amount ELSE local_amount END AS signed_local
  FROM j
), e AS (
  SELECT CAST(last_day(m) AS DATE) AS e FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)
), snaps AS (
  SELECT e.e AS snapshot_date, d.* FROM d JOIN e ON d.posting_date <= e.e AND (d.o OR d.clearing_date > e.e)
), allrows AS (
  SELECT snapshot_date, company, fiscal_year, doc_id, line, signed_local, due_date, posting_date FROM snaps
  UNION ALL
  SELECT NULL, company, fiscal_year, doc_id, line, signed_local, due_date, posting_date FROM d
  WHERE NOT EXISTS (SELECT 1 FROM snaps s WHERE s.company = d.company AND s.fiscal_year = d.fiscal_year
                    AND s.doc_id = d.doc_id AND s.line = d.line)
), ages AS (
  SELECT *, CAST(snapshot_date - due_date AS INTEGER) AS age_due, CAST(snapshot_date - posting_date AS INTEGER) AS age_posting
  FROM allrows
)
SELECT snapshot_date, company, fiscal_year, doc_id, line, signed_local, age_due,
       CASE WHEN age_due IS NULL THEN NULL WHEN age_due < -360 THEN 1 WHEN age_due <= -181 THEN 2 WHEN age_due <= -91 THEN 3
            WHEN age_due <= -61 THEN 4 WHEN age_due <= -31 THEN 5 WHEN age_due <= -1 THEN 6 WHEN age_due = 0 THEN 7
            WHEN age_due <= 30 THEN 8 WHEN age_due <= 60 THEN 9 WHEN age_due <= 90 THEN 10 WHEN age_due <= 180 THEN 11
            WHEN age_due <= 360 THEN 12 ELSE 13 END AS band_due,
       age_posting,
       CASE WHEN age_posting IS NULL THEN NULL WHEN age_posting < -360 THEN 1 WHEN age_posting <= -181 THEN 2
            WHEN age_posting <= -91 THEN 3 WHEN age_posting <= -61 THEN 4 WHEN age_posting <= -31 THEN 5
            WHEN age_posting <= -1 THEN 6 WHEN age_posting = 0 THEN 7 WHEN age_posting <= 30 THEN 8
            WHEN age_posting <= 60 THEN 9 WHEN age_posting <= 90 THEN 10 WHEN age_posting <= 180 THEN 11
            WHEN age_posting <= 360 THEN 12 ELSE 13 END AS band_posting
FROM ages
