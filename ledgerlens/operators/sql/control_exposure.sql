-- Manual postings to GR/IR clearing in companies whose account allows manual posting.
WITH h AS (
  SELECT DISTINCT company, fiscal_year, doc_id FROM doc_headers
  WHERE trim(status) = '' AND upper(trim(origin)) = 'BKPF' AND trim(coalesce(batch, '')) = ''
    AND regexp_full_match(upper(trim(user_id)), 'U[0-9]{4}')
    AND upper(trim(tcode)) IN ('FB01','FB50','FB60','FB65','FB70','FB75','F-02','F-43','F-04','FB05','FB08')
)
SELECT l.company, l.fiscal_year, count(DISTINCT l.doc_id) AS documents, count(*) AS lines,
       coalesce(sum(local_amount) FILTER (WHERE side = 'S'), 0) AS debit, coalesce(sum(local_amount) FILTER (WHERE side = 'H'), 0) AS credit
FROM (SELECT DISTINCT * FROM doc_lines WHERE account = '0000191100') l JOIN h USING (company, fiscal_year, doc_id)
WHERE l.company IN (SELECT company FROM accounts WHERE account = '0000191100' AND manual_ok)
GROUP BY ALL
