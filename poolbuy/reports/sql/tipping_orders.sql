WITH running AS (
    SELECT g.groupbuy_id, g.target_qty, o.order_id, o.ordered_at AS reached_at,
           row_number() OVER in_turn AS orders_needed,
           (sum(o.quantity) OVER in_turn)::BIGINT AS reached_qty
    FROM (SELECT DISTINCT * FROM gb_order WHERE status IS DISTINCT FROM 'cancelled') o
    JOIN gb_groupbuy g USING (groupbuy_id)
    WHERE g.target_qty > 0 AND o.quantity IS NOT NULL AND o.ordered_at IS NOT NULL
    WINDOW in_turn AS (PARTITION BY g.groupbuy_id ORDER BY o.ordered_at, o.order_id)
)
SELECT groupbuy_id, order_id, reached_at, orders_needed, reached_qty
FROM running
WHERE reached_qty >= target_qty
QUALIFY orders_needed = min(orders_needed) OVER (PARTITION BY groupbuy_id)
