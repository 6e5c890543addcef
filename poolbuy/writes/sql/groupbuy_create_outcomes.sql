SELECT request_id, groupbuy_id,
       CASE
           WHEN groupbuy_id IS NULL OR organizer_id IS NULL OR product_id IS NULL OR target_qty IS NULL
               OR group_price IS NULL OR start_at IS NULL OR end_at IS NULL OR status IS NULL THEN 'missing_value'
           WHEN status <> 'active' THEN 'bad_status'
           WHEN target_qty <= 0 OR group_price < 0 OR start_at >= end_at THEN 'bad_value'
           WHEN groupbuy_id IN (SELECT groupbuy_id FROM gb_groupbuy)
               OR count(*) OVER (PARTITION BY groupbuy_id) > 1 THEN 'duplicate_key'
           WHEN organizer_id NOT IN (SELECT member_id FROM gb_member WHERE status = 'active')
               OR product_id NOT IN (
                   SELECT p.product_id
                   FROM gb_product p
                   JOIN gb_supplier s USING (supplier_id)
                   WHERE p.status = 'active' AND p.stock_qty > 0 AND s.status = 'active'
               ) THEN 'parent_not_eligible'
           ELSE 'ok'
       END AS outcome
FROM gb_create_request
WHERE target_table = 'gb_groupbuy'
