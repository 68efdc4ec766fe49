-- Goods movements of order lines, signed, converted to EUR at the posting date, with receipt and issue subsets.
WITH r AS (
  SELECT upper(trim(from_currency)) AS cur,
         CAST(strptime(CAST(99999999 - CAST(valid_from_inv AS INTEGER) AS VARCHAR), '%Y%m%d') AS DATE) AS vf,
         arg_min(CASE WHEN rate < 0 THEN 1.0 / abs(CAST(rate AS DOUBLE)) ELSE CAST(rate AS DOUBLE) END
                 * coalesce(to_factor, 1) / coalesce(from_factor, 1),
                 (rate, coalesce(from_factor, 1), coalesce(to_factor, 1))) AS mult
  FROM fx_rates WHERE upper(trim(rate_type)) = 'M' AND upper(trim(to_currency)) = 'EUR' AND rate <> 0 GROUP BY ALL
), m AS (
  SELECT doc_id, doc_line, po_id, po_line, posting_date, movement_type, upper(trim(currency)) AS cur,
         CASE WHEN movement_type = '102' THEN 'issue' ELSE 'receipt' END AS kind,
         CASE WHEN side = 'H' THEN -quantity ELSE quantity END AS signed_quantity,
         CASE WHEN side = 'H' THEN -amount ELSE amount END AS signed_value
  FROM (SELECT DISTINCT * FROM po_history) WHERE event_type = '1'
), j AS (SELECT m.*, r.mult FROM m ASOF LEFT JOIN r ON m.cur = r.cur AND m.posting_date >= r.vf)
SELECT doc_id, doc_line, po_id, po_line, posting_date, movement_type, kind, signed_quantity, signed_value,
       round(signed_value * pow(10, 2 - coalesce(cu.decimals, 2)) * CASE WHEN j.cur = 'EUR' THEN 1.0 ELSE coalesce(mult, 1.0) END, 4) AS value_eur,
       coalesce(j.cur <> 'EUR', true) AND mult IS NULL AS rate_missing, kind = 'receipt' AS is_receipt, kind = 'issue' AS is_issue
FROM j LEFT JOIN currencies cu ON upper(trim(cu.currency)) = j.cur
