-- One row per line key, the first row over the remaining columns (nulls first), with the key's row count.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY company, fiscal_year, doc_id, line) AS key_rows,
         row_number() OVER (PARTITION BY company, fiscal_year, doc_id, line ORDER BY
           account NULLS FIRST, account_type NULLS FIRST, side NULLS FIRST, local_amount NULLS FIRST, doc_amount NULLS FIRST,
           partner_id NULLS FIRST, cost_centre NULLS FIRST, profit_centre NULLS FIRST, clearing_doc NULLS FIRST,
           clearing_date NULLS FIRST, assignment NULLS FIRST, item_text NULLS FIRST, baseline_date NULLS FIRST,
           term_days_1 NULLS FIRST, term_days_2 NULLS FIRST, term_days_3 NULLS FIRST, invoice_ref NULLS FIRST,
           payment_block NULLS FIRST, net_flag NULLS FIRST, po_id NULLS FIRST, po_line NULLS FIRST) AS rn
  FROM doc_lines
) WHERE rn = 1
