WITH requests AS (
    SELECT min(request_id) AS request_id, groupbuy_id, actor_id
    FROM gb_delete_request
    WHERE target_table = 'gb_groupbuy'
    GROUP BY groupbuy_id, actor_id
)
SELECT r.*,
       CASE
           WHEN t.groupbuy_id IS NULL THEN 'not_found'
           WHEN t.status IS DISTINCT FROM 'active' THEN 'bad_status'
           WHEN r.actor_id IS NULL OR r.actor_id IS DISTINCT FROM t.organizer_id THEN 'not_owner'
           WHEN t.groupbuy_id IN (SELECT groupbuy_id FROM gb_order) THEN 'referenced'
           ELSE 'ok'
       END AS outcome
FROM requests r
LEFT JOIN gb_groupbuy t ON t.groupbuy_id = r.groupbuy_id
