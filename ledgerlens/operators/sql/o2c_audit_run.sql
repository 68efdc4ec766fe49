-- Findings per sales flow: stages reached, steps out of order, days from the first document to the payment.
WITH flow AS (
  -- Flows of sales documents: every line goes back to a first line; one row per first line.
  WITH RECURSIVE item AS (SELECT DISTINCT * FROM sales_items),
  up(kind, doc_id, line, top_kind, top_id, top_line) AS (
    SELECT i.kind, i.doc_id, i.line, i.kind, i.doc_id, i.line
    FROM item i LEFT JOIN item p ON p.doc_id = i.ref_id AND p.line = i.ref_line AND p.kind = i.ref_kind
    WHERE p.doc_id IS NULL
    UNION ALL
    SELECT i.kind, i.doc_id, i.line, u.top_kind, u.top_id, u.top_line
    FROM item i JOIN up u ON u.doc_id = i.ref_id AND u.line = i.ref_line AND u.kind = i.ref_kind
  ), head AS (
    SELECT DISTINCT company, fiscal_year, doc_id, posting_date FROM doc_headers WHERE trim(status) = ''
  ), customer AS (
    SELECT company, fiscal_year, doc_id, max(clearing_date) AS paid_on, max_by(clearing_doc, (clearing_date, clearing_doc)) AS paid_by
    FROM (SELECT DISTINCT * FROM doc_lines WHERE account_type = 'D')
    GROUP BY ALL
    HAVING bool_and(clearing_doc <> '' AND clearing_doc <> doc_id AND clearing_date > DATE '1900-01-01')
  ), step AS (
    SELECT u.top_kind, u.top_id, u.top_line, i.*, h.posting_date, c.paid_on, c.paid_by
    FROM up u JOIN item i USING (doc_id, line)
    LEFT JOIN head h ON h.company = i.company AND h.fiscal_year = i.ledger_year AND h.doc_id = i.ledger_doc
    LEFT JOIN customer c ON c.company = h.company AND c.fiscal_year = h.fiscal_year AND c.doc_id = h.doc_id
  )
  SELECT s.top_kind AS start, s.top_id AS start_id, s.top_line AS start_line, min(s.company) AS company,
         min(s.customer_id) AS customer_id, any_value(t.created_on) AS start_date, any_value(t.rejection) IS NOT NULL AS rejected,
         bool_or(coalesce(s.doc_type IN ('RE', '602'), false) OR coalesce(t.doc_type IN ('RE', '602'), false)) AS is_return,
         arg_min(s.doc_id, (s.created_on, s.doc_id)) FILTER (s.kind = 'delivery') AS delivery_id,
         min(s.created_on) FILTER (s.kind = 'delivery') AS delivery_date,
         arg_min(s.doc_id, (s.created_on, s.doc_id)) FILTER (s.kind = 'issue') AS issue_id,
         min(s.created_on) FILTER (s.kind = 'issue') AS issue_date,
         arg_min(s.doc_id, (s.created_on, s.doc_id)) FILTER (s.kind = 'bill') AS bill_id,
         min(s.created_on) FILTER (s.kind = 'bill') AS bill_date,
         arg_min(s.ledger_doc, (s.posting_date, s.ledger_doc)) FILTER (s.posting_date IS NOT NULL) AS ledger_doc,
         min(s.posting_date) AS posting_date,
         arg_min(s.paid_by, (s.paid_on, s.paid_by)) FILTER (s.paid_on IS NOT NULL) AS payment_doc,
         min(s.paid_on) AS payment_date,
         count(*) FILTER (s.kind = 'delivery') AS deliveries, count(*) FILTER (s.kind = 'issue') AS issues,
         count(*) FILTER (s.kind = 'bill') AS bills, count(*) FILTER (s.kind = 'bill' AND s.paid_on IS NULL) AS unpaid_bills
  FROM step s JOIN item t ON t.doc_id = s.top_id AND t.line = s.top_line
  GROUP BY s.top_kind, s.top_id, s.top_line
)
SELECT start, start_id, start_line, delivery_id IS NOT NULL AS delivered, issue_id IS NOT NULL AS issued,
       bill_id IS NOT NULL AS billed, ledger_doc IS NOT NULL AS posted, payment_doc IS NOT NULL AS paid,
       coalesce(bill_date < issue_date, false) AS billed_before_issue,
       start = 'order' AND coalesce(start_date > delivery_date, false) AS order_after_delivery,
       date_diff('day', least(start_date, delivery_date, issue_date, bill_date), payment_date) AS days_to_cash
FROM flow
