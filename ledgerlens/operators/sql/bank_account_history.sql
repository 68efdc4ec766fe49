-- Validity spell of each supplier bank value and the payments made within it.
WITH c AS (SELECT DISTINCT * FROM change_log WHERE table_name = 'LFBK' AND field IN ('BANKN', 'IBAN')),
g AS (
  SELECT object_id, field, change_id, min(changed_at) AS ts,
         max(old_value) FILTER (WHERE action IN ('D', 'U')) AS old_value,
         max(new_value) FILTER (WHERE action IN ('I', 'U')) AS new_value
  FROM c GROUP BY ALL
), s AS (
  SELECT *, lead(ts) OVER w AS valid_to, lead(change_id) OVER w IS NOT NULL AND lead(new_value) OVER w IS NULL AS removed
  FROM g WINDOW w AS (PARTITION BY object_id, field ORDER BY ts, change_id)
)
SELECT s.object_id, s.field, s.change_id, s.new_value AS value, s.ts AS valid_from, s.valid_to, s.removed,
       (SELECT count(*) FROM payment_runs p WHERE NOT p.proposal AND p.partner_id = s.object_id
          AND p.run_date >= CAST(s.ts AS DATE) AND (s.valid_to IS NULL OR p.run_date < CAST(s.valid_to AS DATE))) AS payments
FROM s WHERE s.new_value IS NOT NULL
