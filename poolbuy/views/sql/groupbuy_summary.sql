SELECT g.organizer_id, g.groupbuy_id, p.product_name, g.status, g.target_qty,
       count(o.order_id) AS order_count,
       count(*) FILTER (o.status = 'pending') AS pending_count,
       coalesce(sum(o.quantity), 0)::BIGINT AS ordered_qty,
       (g.group_price * coalesce(sum(o.quantity), 0)::BIGINT)::DECIMAL(18, 2) AS order_amount
FROM gb_groupbuy g
LEFT JOIN gb_product p USING (product_id)
LEFT JOIN (SELECT DISTINCT * FROM gb_order WHERE status IS DISTINCT FROM 'cancelled') o USING (groupbuy_id)
GROUP BY g.organizer_id, g.groupbuy_id, p.product_name, g.status, g.target_qty, g.group_price
