SELECT DISTINCT *, NULL::BIGINT AS last_change_id
FROM gb_order
WHERE order_id NOT IN (SELECT order_id FROM gb_order_change)
UNION ALL
SELECT DISTINCT order_id, groupbuy_id, member_id, quantity, status, ordered_at, note, change_id
FROM gb_order_change
WHERE op <> 'delete' AND change_id IN (SELECT max(change_id) FROM gb_order_change GROUP BY order_id)
