-- Partner join keys and name collisions.
WITH k AS (
  SELECT partner_id, regexp_replace(partner_id, '^0+', '') AS id_key,
         upper(regexp_replace(name, '[^\p{L}\p{Nd}]', '', 'g')) AS name_key
  FROM partners
)
SELECT k.*, coalesce(EXISTS (SELECT 1 FROM k o WHERE o.name_key = k.name_key AND o.partner_id <> k.partner_id
                             AND k.name_key <> ''), false) AS name_collides
FROM k
