WITH requests AS (
    SELECT 'create' AS action, request_id, target_table, actor_role, requested_at FROM gb_create_request
    UNION ALL
    SELECT 'delete', request_id, target_table, actor_role, requested_at FROM gb_delete_request
)
SELECT action, request_id, target_table, actor_role,
       CASE
           WHEN target_table IN ('gb_member', 'gb_supplier', 'gb_product') THEN 'admin'
           WHEN target_table = 'gb_groupbuy' AND action = 'delete' THEN 'organizer'
           WHEN target_table IN ('gb_groupbuy', 'gb_order') THEN 'member'
       END AS required_role,
       requested_at
FROM requests
WHERE actor_role IS NULL OR required_role IS NULL OR actor_role <> required_role
