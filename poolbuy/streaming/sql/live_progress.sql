SELECT g.groupbuy_id, g.target_qty,
       count(*) AS order_count,
       coalesce(sum(o.quantity), 0)::BIGINT AS ordered_qty,
       count(DISTINCT o.member_id) AS participant_count,
       coalesce(sum(o.quantity), 0) >= g.target_qty AS target_reached
FROM (SELECT DISTINCT * FROM gb_order WHERE status IS DISTINCT FROM 'cancelled') o
JOIN gb_groupbuy g USING (groupbuy_id)
GROUP BY g.groupbuy_id, g.target_qty
