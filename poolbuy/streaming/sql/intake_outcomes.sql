WITH checked AS (
    SELECT r.request_id, r.order_id,
           CASE
               WHEN r.order_id IS NULL OR r.groupbuy_id IS NULL OR r.member_id IS NULL
                   OR r.quantity IS NULL OR r.status IS NULL THEN 'missing_value'
               WHEN r.status <> 'pending' THEN 'bad_status'
               WHEN r.quantity <= 0 THEN 'bad_value'
               WHEN r.order_id IN (SELECT order_id FROM gb_order) THEN 'duplicate_key'
               WHEN r.member_id NOT IN (SELECT member_id FROM gb_member WHERE status = 'active')
                   OR NOT EXISTS (
                       SELECT *
                       FROM gb_groupbuy g
                       JOIN gb_product p ON p.product_id = g.product_id
                       JOIN gb_member m ON m.member_id = g.organizer_id
                       WHERE g.groupbuy_id = r.groupbuy_id AND g.status = 'active'
                         AND g.start_at <= r.requested_at AND r.requested_at < g.end_at
                   ) THEN 'parent_not_eligible'
           END AS fault
    FROM gb_create_request r
    WHERE r.target_table = 'gb_order'
), decided AS (
    SELECT order_id,
           CASE
               WHEN fault IS NOT NULL THEN fault
               WHEN row_number() OVER (PARTITION BY order_id, fault ORDER BY request_id) = 1 THEN 'ok'
               ELSE 'duplicate_key'
           END AS outcome
    FROM checked
)
SELECT order_id, outcome, count(*) AS request_count FROM decided GROUP BY ALL
