WITH requests AS (
    SELECT min(request_id) AS request_id, member_id
    FROM gb_delete_request
    WHERE target_table = 'gb_member'
    GROUP BY member_id
)
SELECT r.*,
       CASE
           WHEN t.member_id IS NULL THEN 'not_found'
           WHEN t.status IS DISTINCT FROM 'inactive' THEN 'bad_status'
           WHEN t.member_id IN (SELECT member_id FROM gb_order)
               OR t.member_id IN (SELECT organizer_id FROM gb_groupbuy) THEN 'referenced'
           ELSE 'ok'
       END AS outcome
FROM requests r
LEFT JOIN gb_member t ON t.member_id = r.member_id
