SELECT request_id, order_id,
       CASE
           WHEN order_id IS NULL OR groupbuy_id IS NULL OR member_id IS NULL OR quantity IS NULL
               OR status IS NULL THEN 'missing_value'
           WHEN status <> 'pending' THEN 'bad_status'
           WHEN quantity <= 0 THEN 'bad_value'
           WHEN order_id IN (SELECT order_id FROM gb_order)
               OR count(*) OVER (PARTITION BY order_id) > 1 THEN 'duplicate_key'
           WHEN member_id NOT IN (SELECT member_id FROM gb_member WHERE status = 'active')
               OR groupbuy_id NOT IN (
                   SELECT g.groupbuy_id
                   FROM gb_groupbuy g
                   JOIN gb_product p USING (product_id)
                   JOIN gb_member m ON m.member_id = g.organizer_id
                   WHERE g.status = 'active'
                     AND g.start_at <= TIMESTAMP '2024-01-15' AND TIMESTAMP '2024-01-15' < g.end_at
               ) THEN 'parent_not_eligible'
           ELSE 'ok'
       END AS outcome
FROM gb_create_request
WHERE target_table = 'gb_order'
