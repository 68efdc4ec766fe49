-- Manual entries: BKPF origin, no batch, dialog user, manual transaction code, not a bank statement.
SELECT company, fiscal_year, doc_id, doc_type, upper(trim(user_id)) AS user_id, tcode,
       coalesce(upper(trim(origin)) = 'BKPF', false)
       AND trim(coalesce(batch, '')) = ''
       AND coalesce(regexp_full_match(upper(trim(user_id)), 'U[0-9]{4}'), false)
       AND coalesce(upper(trim(tcode)) IN ('FB01','FB50','FB60','FB65','FB70','FB75','F-02','F-43','F-04','FB05','FB08'), false)
       AND NOT coalesce(upper(trim(tcode)) IN ('FF67','FEBAN'), false) AS is_manual
FROM (SELECT DISTINCT * FROM doc_headers) WHERE trim(status) = ''
