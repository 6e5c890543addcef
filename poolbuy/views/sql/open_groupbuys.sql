SELECT g.groupbuy_id, p.product_name, m.member_name AS organizer_name, g.group_price, g.target_qty, g.end_at
FROM gb_groupbuy g
JOIN gb_product p USING (product_id)
JOIN gb_member m ON m.member_id = g.organizer_id
WHERE g.status = 'active' AND g.start_at <= TIMESTAMP '2024-01-15' AND TIMESTAMP '2024-01-15' < g.end_at
