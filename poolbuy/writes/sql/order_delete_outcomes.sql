WITH requests AS (
    SELECT min(request_id) AS request_id, order_id, actor_id
    FROM gb_delete_request
    WHERE target_table = 'gb_order'
    GROUP BY order_id, actor_id
)
SELECT r.*,
       CASE
           WHEN t.order_id IS NULL THEN 'not_found'
           WHEN t.status IS DISTINCT FROM 'pending' THEN 'bad_status'
           WHEN r.actor_id IS NULL OR r.actor_id IS DISTINCT FROM t.member_id THEN 'not_owner'
           WHEN t.order_id IN (SELECT order_id FROM gb_payment)
               OR t.order_id IN (SELECT order_id FROM gb_fulfillment) THEN 'referenced'
           ELSE 'ok'
       END AS outcome
FROM requests r
LEFT JOIN (SELECT DISTINCT * FROM gb_order) t ON t.order_id = r.order_id
