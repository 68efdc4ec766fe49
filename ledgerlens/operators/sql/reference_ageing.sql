-- Customer items paired with the earliest offsetting debit anchor of the same assignment.
WITH l AS (SELECT DISTINCT * FROM doc_lines WHERE account_type = 'D'),
h AS (SELECT DISTINCT company, fiscal_year, doc_id, doc_date, reference FROM doc_headers WHERE trim(status) = ''),
i AS (
  SELECT l.company, l.fiscal_year, l.doc_id, l.line, l.side, l.assignment, h.doc_date, h.reference,
         CASE WHEN side = 'H' THEN -local_amount ELSE local_amount END AS amt
  FROM l JOIN h USING (company, fiscal_year, doc_id)
), a AS (SELECT * FROM i WHERE side = 'S' AND trim(assignment) <> '' AND assignment = reference),
p AS (
  SELECT i.company, i.fiscal_year, i.doc_id, i.line, i.assignment, i.doc_date,
         arg_min(a.fiscal_year, (a.doc_date, a.fiscal_year, a.doc_id, a.line)) AS anchor_fiscal_year,
         arg_min(a.doc_id, (a.doc_date, a.fiscal_year, a.doc_id, a.line)) AS anchor_doc_id,
         arg_min(a.line, (a.doc_date, a.fiscal_year, a.doc_id, a.line)) AS anchor_line,
         min(a.doc_date) AS anchor_date
  FROM i JOIN a ON i.company = a.company AND i.assignment = a.assignment AND abs(i.amt + a.amt) < 0.2
                AND NOT (i.fiscal_year = a.fiscal_year AND i.doc_id = a.doc_id AND i.line = a.line)
  GROUP BY ALL
)
SELECT company, fiscal_year, doc_id, line, assignment, anchor_fiscal_year, anchor_doc_id, anchor_line,
       CAST(doc_date - anchor_date AS INTEGER) AS gap_days,
       CASE WHEN doc_date - anchor_date < 0 THEN '< 0' WHEN doc_date - anchor_date <= 30 THEN '00 - 30'
            WHEN doc_date - anchor_date <= 60 THEN '31 - 60' WHEN doc_date - anchor_date <= 90 THEN '61 - 90'
            WHEN doc_date - anchor_date <= 120 THEN '91 - 120' WHEN doc_date - anchor_date <= 150 THEN '121 - 150'
            ELSE '> 150' END AS band
FROM p
