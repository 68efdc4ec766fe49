-- Ledger activity per company, year, period and manual flag.
WITH l AS (SELECT DISTINCT * FROM doc_lines),
h AS (
  SELECT DISTINCT company, fiscal_year, doc_id, period, user_id, status,
         coalesce(upper(trim(origin)) = 'BKPF', false) AND trim(coalesce(batch, '')) = ''
         AND coalesce(regexp_full_match(upper(trim(user_id)), 'U[0-9]{4}'), false)
         AND coalesce(upper(trim(tcode)) IN ('FB01','FB50','FB60','FB65','FB70','FB75','F-02','F-43','F-04','FB05','FB08'), false) AS manual
  FROM doc_headers WHERE trim(status) = ''
)
SELECT company, fiscal_year, h.period, h.manual, count(DISTINCT doc_id) AS documents, count(*) AS lines,
       sum(CASE WHEN side = 'S' THEN local_amount ELSE 0 END) AS debit,
       sum(CASE WHEN side = 'H' THEN local_amount ELSE 0 END) AS credit,
       count(DISTINCT upper(trim(h.user_id))) AS users
FROM l JOIN h USING (company, fiscal_year, doc_id)
GROUP BY ALL
