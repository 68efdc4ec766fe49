-- Entries entered after posting, banded by delay; month-end entries posted back into the month.
SELECT company, fiscal_year, doc_id, posting_date, entry_date,
       CAST(entry_date - posting_date AS INTEGER) AS days_late,
       CASE WHEN entry_date - posting_date <= 32 THEN '1-32' WHEN entry_date - posting_date <= 60 THEN '33-60'
            WHEN entry_date - posting_date <= 90 THEN '61-90' WHEN entry_date - posting_date <= 120 THEN '91-120'
            WHEN entry_date - posting_date <= 180 THEN '121-180' WHEN entry_date - posting_date <= 360 THEN '181-360'
            ELSE '>360' END AS band,
       (day(entry_date) >= 25 OR day(entry_date) <= 3) AND day(posting_date) BETWEEN 1 AND 24 AS period_end_backdating
FROM (SELECT DISTINCT * FROM doc_headers) WHERE trim(status) = '' AND entry_date > posting_date
