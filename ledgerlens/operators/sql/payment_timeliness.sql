-- Due dates, planned and actual days outstanding, days late of every item.
WITH l AS (SELECT DISTINCT * FROM doc_lines WHERE account_type IN ('K', 'D')),
h AS (SELECT DISTINCT company, fiscal_year, doc_id, doc_date, posting_date FROM doc_headers WHERE trim(status) = ''),
j AS (
  SELECT l.*, h.doc_date, h.posting_date,
         (trim(clearing_doc) = '' OR clearing_date IS NULL OR clearing_date = DATE '1900-01-01') AS o,
         CASE WHEN baseline_date IS NULL OR baseline_date = DATE '1900-01-01' THEN h.doc_date ELSE baseline_date END AS st
  FROM l JOIN h USING (company, fiscal_year, doc_id)
), d AS (
  SELECT *, CASE WHEN account_type = 'D' AND side = 'H' AND invoice_ref IS NULL THEN st
                 ELSE st + CAST(CASE WHEN term_days_3 <> 0 THEN term_days_3 WHEN term_days_2 <> 0 THEN term_days_2
                                     WHEN term_days_1 <> 0 THEN term_days_1 ELSE 0 END AS INTEGER) END AS due_date
  FROM j
)
SELECT company, fiscal_year, doc_id, line, CAST(due_date AS DATE) AS due_date,
       CAST(due_date - posting_date AS INTEGER) AS planned_days,
       CASE WHEN NOT o THEN CAST(clearing_date - posting_date AS INTEGER) END AS actual_days,
       CASE WHEN NOT o THEN CAST(clearing_date - due_date AS INTEGER) END AS days_late,
       CASE WHEN o THEN NULL WHEN clearing_date < due_date THEN 'early' WHEN clearing_date = due_date THEN 'on_time'
            ELSE 'late' END AS timeliness
FROM d
