-- Manual documents entered in a closing window (last day - 2 to the 5th of next month), debit totals banded.
WITH h AS (
  SELECT DISTINCT company, fiscal_year, doc_id, entry_date, origin, batch, user_id, tcode, status FROM doc_headers
), m AS (
  SELECT *, CASE WHEN entry_date >= last_day(entry_date) - INTERVAL 2 DAY THEN date_trunc('month', entry_date)
                 WHEN day(entry_date) <= 5 THEN date_trunc('month', entry_date) - INTERVAL 1 MONTH END AS wm
  FROM h WHERE trim(status) = '' AND upper(trim(origin)) = 'BKPF' AND trim(coalesce(batch, '')) = ''
    AND regexp_full_match(upper(trim(user_id)), 'U[0-9]{4}')
    AND upper(trim(tcode)) IN ('FB01','FB50','FB60','FB65','FB70','FB75','F-02','F-43','F-04','FB05','FB08')
), t AS (
  SELECT m.company, m.fiscal_year, m.doc_id, m.entry_date, CAST(m.wm AS DATE) AS window_month,
         coalesce(sum(CASE WHEN l.side = 'S' THEN l.local_amount END), 0) AS debit_total
  FROM m JOIN (SELECT DISTINCT * FROM doc_lines) l USING (company, fiscal_year, doc_id)
  WHERE m.wm IS NOT NULL
  GROUP BY ALL
)
SELECT *, CASE WHEN debit_total < 25000 THEN 'below 25000' WHEN debit_total < 50000 THEN 'from 25000'
               ELSE 'from 50000' END AS band
FROM t
