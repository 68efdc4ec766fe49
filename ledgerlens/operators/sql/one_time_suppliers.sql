-- Payments to one-time suppliers and to regular suppliers paid only once.
WITH pay AS (SELECT DISTINCT * FROM payment_runs WHERE NOT proposal),
n AS (SELECT partner_id, count(*) AS c FROM pay GROUP BY ALL)
SELECT pay.company, pay.doc_id, pay.partner_id, pay.amount,
       CASE WHEN p.one_time THEN 'one_time' ELSE 'paid_once' END AS reason
FROM pay JOIN partners p USING (partner_id) JOIN n USING (partner_id)
WHERE p.one_time OR n.c = 1
