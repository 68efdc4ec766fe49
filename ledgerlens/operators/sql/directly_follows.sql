-- Activity and user transitions per case with START and END nodes.
WITH h AS (SELECT DISTINCT * FROM po_history),
r AS (SELECT po_id, po_line, arg_min(doc_id, (posting_date, doc_id)) AS receipt_doc, min(posting_date) AS receipt_date
      FROM h WHERE event_type = '1' GROUP BY ALL),
i AS (SELECT po_id, po_line, arg_min(doc_id, (posting_date, doc_id)) AS invoice_doc, min(posting_date) AS invoice_date
      FROM h WHERE event_type IN ('2', '3', '4') GROUP BY ALL),
re AS (SELECT l.* FROM (SELECT DISTINCT * FROM doc_lines) l
       JOIN (SELECT DISTINCT company, fiscal_year, doc_id FROM doc_headers WHERE trim(status) = '' AND doc_type = 'RE') x
       USING (company, fiscal_year, doc_id)),
ld AS (SELECT po_id, po_line, arg_min(company, (doc_id, company, fiscal_year)) AS ledger_company,
              arg_min(fiscal_year, (doc_id, company, fiscal_year)) AS ledger_fy, min(doc_id) AS ledger_doc
       FROM re WHERE po_id IS NOT NULL AND po_line IS NOT NULL GROUP BY ALL),
k AS (SELECT company, fiscal_year, doc_id, arg_min(clearing_doc, line) AS cdoc, arg_min(clearing_date, line) AS cdate
      FROM re WHERE account_type = 'K' GROUP BY ALL),
flows AS (
SELECT p.po_id, p.po_line, p.po_date, r.receipt_doc, r.receipt_date, i.invoice_doc, i.invoice_date,
       ld.ledger_company, ld.ledger_doc,
       CASE WHEN trim(k.cdoc) <> '' AND k.cdoc <> ld.ledger_doc THEN k.cdoc END AS payment_doc,
       CASE WHEN trim(k.cdoc) <> '' AND k.cdoc <> ld.ledger_doc AND k.cdate <> DATE '1900-01-01' THEN k.cdate END AS payment_date
FROM (SELECT DISTINCT po_id, po_line, po_date FROM po_lines) p
LEFT JOIN r USING (po_id, po_line) LEFT JOIN i USING (po_id, po_line) LEFT JOIN ld USING (po_id, po_line)
LEFT JOIN k ON k.company = ld.ledger_company AND k.fiscal_year = ld.ledger_fy AND k.doc_id = ld.ledger_doc
),
hdr AS (SELECT company, doc_id, any_value(posting_date) AS posted, any_value(user_id) AS uid
        FROM (SELECT DISTINCT company, fiscal_year, doc_id, posting_date, user_id FROM doc_headers) GROUP BY ALL),
po AS (SELECT DISTINCT * FROM po_lines),
ev AS (
  SELECT po_id, po_line, 'create_po' AS activity, po_date AS activity_date, 1 AS stage, upper(trim(created_by)) AS user_id,
         po_id AS source_doc FROM po
  UNION ALL
  SELECT h.po_id, h.po_line, CASE WHEN h.event_type IN ('2', '3', '4') THEN 'invoice'
                                  WHEN h.movement_type = '102' THEN 'receipt_reversal' ELSE 'goods_receipt' END,
         h.posting_date, CASE WHEN h.event_type IN ('2', '3', '4') THEN 4 ELSE 3 END, upper(trim(h.user_id)), h.doc_id
  FROM h JOIN (SELECT DISTINCT po_id, po_line FROM po) k USING (po_id, po_line) WHERE h.event_type IN ('1', '2', '3', '4')
  UNION ALL
  SELECT f.po_id, f.po_line, 'ledger_invoice', d.posted, 5, upper(trim(d.uid)), f.ledger_doc
  FROM flows f LEFT JOIN hdr d ON d.company = f.ledger_company AND d.doc_id = f.ledger_doc WHERE f.ledger_doc IS NOT NULL
  UNION ALL
  SELECT f.po_id, f.po_line, 'payment', f.payment_date, 6, upper(trim(d.uid)), f.payment_doc
  FROM flows f LEFT JOIN hdr d ON d.company = f.ledger_company AND d.doc_id = f.payment_doc WHERE f.payment_doc IS NOT NULL
), span AS (SELECT po_id, po_line, max(activity_date) AS last_day FROM ev GROUP BY ALL),
chg AS (
  SELECT p.po_id, p.po_line, 'po_change' AS activity, CAST(c.changed_at AS DATE) AS activity_date, 2 AS stage,
         upper(trim(c.user_id)) AS user_id, c.change_id AS source_doc
  FROM (SELECT DISTINCT * FROM change_log WHERE upper(trim(object_class)) = 'EINKBELEG') c
  JOIN (SELECT DISTINCT po_id, po_line, po_date FROM po) p ON p.po_id = c.object_id
  JOIN span s ON s.po_id = p.po_id AND s.po_line = p.po_line
  WHERE CAST(c.changed_at AS DATE) BETWEEN p.po_date AND s.last_day
), log AS (
  SELECT po_id, po_line,
         CAST(row_number() OVER (PARTITION BY po_id, po_line ORDER BY activity_date, stage, source_doc, activity, user_id) AS INTEGER) AS position,
         activity, activity_date, stage, user_id, source_doc
  FROM (SELECT * FROM ev UNION ALL SELECT * FROM chg)
), n AS (
  SELECT *, coalesce(user_id, 'UNKNOWN') AS u,
         coalesce(lead(activity) OVER w, 'END') AS next_activity,
         coalesce(lead(coalesce(user_id, 'UNKNOWN')) OVER w, 'END') AS next_user
  FROM log WINDOW w AS (PARTITION BY po_id, po_line ORDER BY position)
), t AS (
  SELECT 'activity' AS kind, activity AS from_node, next_activity AS to_node FROM n
  UNION ALL SELECT 'user', u, next_user FROM n
  UNION ALL SELECT 'activity', 'START', activity FROM n WHERE position = 1
  UNION ALL SELECT 'user', 'START', u FROM n WHERE position = 1
)
SELECT kind, from_node, to_node, count(*) AS transitions FROM t GROUP BY ALL
