-- Supplier bank details changed and later changed back.
WITH c AS (SELECT DISTINCT * FROM change_log WHERE table_name = 'LFBK' AND field IN ('BANKN', 'IBAN')),
g AS (
  SELECT object_id, field, change_id, min(changed_at) AS ts,
         max(old_value) FILTER (WHERE action IN ('D', 'U')) AS old_value,
         max(new_value) FILTER (WHERE action IN ('I', 'U')) AS new_value
  FROM c GROUP BY ALL
), s AS (SELECT *, row_number() OVER (PARTITION BY object_id, field ORDER BY ts, change_id) AS seq FROM g)
SELECT i.object_id, i.field, i.change_id AS change_i, j.change_id AS change_j, i.old_value AS value,
       CAST(CAST(j.ts AS DATE) - CAST(i.ts AS DATE) AS INTEGER) AS gap_days, j.seq - i.seq - 1 AS "between"
FROM s i JOIN s j ON i.object_id = j.object_id AND i.field = j.field AND i.seq < j.seq AND j.new_value = i.old_value
WHERE i.old_value IS NOT NULL
