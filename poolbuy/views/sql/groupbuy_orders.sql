SELECT g.organizer_id, g.groupbuy_id, o.order_id, o.member_id, m.member_name, o.quantity,
       (o.quantity::BIGINT * g.group_price)::DECIMAL(18, 2) AS order_amount,
       o.status AS order_status
FROM (SELECT DISTINCT * FROM gb_order) o
JOIN gb_groupbuy g USING (groupbuy_id)
JOIN gb_member m USING (member_id)
