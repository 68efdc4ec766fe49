-- Customer invoices open at each month end followed through the next six months by how they were settled.
WITH l AS (SELECT DISTINCT * FROM doc_lines WHERE account_type = 'D'),
h AS (SELECT DISTINCT company, fiscal_year, doc_id, doc_type, posting_date FROM doc_headers WHERE trim(status) = ''),
i AS (
  SELECT l.*, h.doc_type, h.posting_date,
         (trim(l.clearing_doc) = '' OR l.clearing_date IS NULL OR l.clearing_date = DATE '1900-01-01') AS o
  FROM l JOIN h USING (company, fiscal_year, doc_id)
), inv AS (SELECT * FROM i WHERE side = 'S' AND upper(trim(doc_type)) = 'DR'),
ck AS (SELECT company, doc_id AS clearing_doc, any_value(upper(trim(doc_type))) AS ct
       FROM (SELECT DISTINCT company, fiscal_year, doc_id, doc_type FROM doc_headers) GROUP BY ALL),
res AS (SELECT company, doc_id AS clearing_doc, sum(local_amount) AS left_open FROM i WHERE o AND side = 'S' GROUP BY ALL),
tog AS (SELECT company, clearing_doc, sum(local_amount) AS paid FROM inv WHERE NOT o GROUP BY ALL),
e AS (SELECT CAST(last_day(m) AS DATE) AS e FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
c AS (SELECT e.e AS cohort, inv.* FROM inv JOIN e ON inv.posting_date <= e.e AND (inv.o OR inv.clearing_date > e.e)),
x AS (
  SELECT c.*, k.k AS month, CAST(last_day(c.cohort + to_months(CAST(k.k AS INTEGER))) AS DATE) AS month_end, ck.ct,
         CASE WHEN res.left_open IS NOT NULL AND tog.paid > 0
              THEN least(1, CAST(res.left_open AS DOUBLE) / CAST(tog.paid AS DOUBLE)) ELSE 0 END AS short
  FROM c CROSS JOIN range(1, 7) k(k)
  LEFT JOIN ck ON ck.company = c.company AND ck.clearing_doc = c.clearing_doc
  LEFT JOIN res ON res.company = c.company AND res.clearing_doc = c.clearing_doc
  LEFT JOIN tog ON tog.company = c.company AND tog.clearing_doc = c.clearing_doc
), y AS (
  SELECT *, NOT o AND clearing_date > CAST(last_day(month_end - INTERVAL 1 MONTH) AS DATE) AND clearing_date <= month_end AS settled,
         CASE WHEN ct IN ('DZ', 'ZP') THEN 'cash' WHEN ct = 'DG' THEN 'credit_note' ELSE 'other' END AS kind,
         CAST(round(local_amount * short, 4) AS DECIMAL(19, 4)) AS deducted
  FROM x
)
SELECT company, cohort AS cohort_month_end, CAST(month AS INTEGER) AS month, month_end,
       coalesce(sum(local_amount - deducted) FILTER (WHERE settled AND kind = 'cash'), 0) AS cash,
       coalesce(sum(deducted) FILTER (WHERE settled AND kind = 'cash'), 0) AS deduction,
       coalesce(sum(local_amount) FILTER (WHERE settled AND kind = 'credit_note'), 0) AS credit_note,
       coalesce(sum(local_amount) FILTER (WHERE settled AND kind = 'other'), 0) AS other,
       coalesce(sum(local_amount) FILTER (WHERE o OR clearing_date > month_end), 0) AS outstanding,
       count(*) AS cohort_items
FROM y GROUP BY ALL
