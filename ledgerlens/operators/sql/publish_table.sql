-- Header columns with the dashboard prefix, every input row kept.
SELECT company AS jh_company, fiscal_year AS jh_fiscal_year, doc_id AS jh_doc_id, period AS jh_period,
       doc_type AS jh_doc_type, posting_date AS jh_posting_date, user_id AS jh_user_id, status AS jh_status
FROM doc_headers
