-- Each supplier payment block with the first later unblock of the same supplier.
WITH c AS (SELECT DISTINCT * FROM change_log WHERE table_name = 'LFB1' AND field = 'ZAHLS'),
b AS (SELECT * FROM c WHERE trim(coalesce(new_value, '')) <> ''),
u AS (SELECT object_id, changed_at FROM c WHERE trim(coalesce(new_value, '')) = '')
SELECT b.object_id, b.change_id, trim(b.new_value) AS block_key, b.changed_at AS blocked_at,
       min(u.changed_at) AS unblocked_at,
       CAST(CAST(min(u.changed_at) AS DATE) - CAST(b.changed_at AS DATE) AS INTEGER) AS days
FROM b LEFT JOIN u ON u.object_id = b.object_id AND u.changed_at > b.changed_at
GROUP BY b.object_id, b.change_id, b.new_value, b.changed_at
