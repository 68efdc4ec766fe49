-- Amount changes with old and new text parsed in guess mode (sign anywhere, either decimal separator).
WITH c AS (SELECT row_number() OVER () AS rid, * FROM change_log WHERE upper(trim(field)) IN ('NETPR', 'MENGE', 'NETWR')),
t AS (
  SELECT c.*, v.which, v.txt, replace(replace(v.txt, ' ', ''), '*', '') AS s
  FROM c, LATERAL (SELECT 'old' AS which, c.old_value AS txt UNION ALL SELECT 'new', c.new_value) v
), b AS (
  SELECT *, replace(s, '-', '') AS body, contains(s, '-') AS neg FROM t
), k AS (
  SELECT *, length(body) - length(replace(body, '.', '')) AS nd, length(body) - length(replace(body, ',', '')) AS nc,
         CASE WHEN contains(body, '.') THEN length(body) - strpos(reverse(body), '.') + 1 ELSE 0 END AS ld,
         CASE WHEN contains(body, ',') THEN length(body) - strpos(reverse(body), ',') + 1 ELSE 0 END AS lc
  FROM b
), n AS (
  SELECT *, CASE
      WHEN nd > 0 AND nc > 0 THEN CASE WHEN ld > lc THEN replace(body, ',', '') ELSE replace(replace(body, '.', ''), ',', '.') END
      WHEN nd > 1 THEN replace(body, '.', '')
      WHEN nc > 1 THEN replace(body, ',', '')
      WHEN nd = 1 THEN CASE WHEN regexp_matches(body, '\.[0-9]{2}$') THEN body ELSE replace(body, '.', '') END
      WHEN nc = 1 THEN CASE WHEN regexp_matches(body, ',[0-9]{2}$') THEN replace(body, ',', '.') ELSE replace(body, ',', '') END
      ELSE body END AS norm
  FROM k
), v AS (
  SELECT *, CASE WHEN contains(s, 'E-') THEN CAST(0 AS DECIMAL(19, 4))
                 WHEN neg THEN -TRY_CAST(norm AS DECIMAL(19, 4)) ELSE TRY_CAST(norm AS DECIMAL(19, 4)) END AS amount
  FROM n
)
SELECT o.object_id, o.change_id, o.field, o.action, o.old_value, o.new_value, o.amount AS old_amount, w.amount AS new_amount,
       o.amount IS NULL OR w.amount IS NULL AS parse_failed
FROM v o JOIN v w ON o.which = 'old' AND w.which = 'new' AND o.rid = w.rid
