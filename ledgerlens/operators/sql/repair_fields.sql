-- Sentinel dates to null; codes trimmed, upper-cased, blank to null.
SELECT company, fiscal_year, doc_id, line, account, account_type, side, local_amount, doc_amount,
       nullif(upper(regexp_replace(partner_id, '^\s+|\s+$', '', 'g')), '') AS partner_id, nullif(upper(regexp_replace(cost_centre, '^\s+|\s+$', '', 'g')), '') AS cost_centre,
       nullif(upper(regexp_replace(profit_centre, '^\s+|\s+$', '', 'g')), '') AS profit_centre, nullif(upper(regexp_replace(clearing_doc, '^\s+|\s+$', '', 'g')), '') AS clearing_doc,
       CASE WHEN clearing_date = DATE '1900-01-01' THEN NULL ELSE clearing_date END AS clearing_date,
       nullif(upper(regexp_replace(assignment, '^\s+|\s+$', '', 'g')), '') AS assignment, item_text,
       CASE WHEN baseline_date = DATE '1900-01-01' THEN NULL ELSE baseline_date END AS baseline_date,
       term_days_1, term_days_2, term_days_3, nullif(upper(regexp_replace(invoice_ref, '^\s+|\s+$', '', 'g')), '') AS invoice_ref,
       nullif(upper(regexp_replace(payment_block, '^\s+|\s+$', '', 'g')), '') AS payment_block, net_flag, nullif(upper(regexp_replace(po_id, '^\s+|\s+$', '', 'g')), '') AS po_id, po_line
FROM doc_lines
