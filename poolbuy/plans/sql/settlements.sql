WITH paid AS (
    SELECT order_id, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM gb_payment WHERE status = 'paid')
    GROUP BY order_id
), expired AS (
    SELECT g.groupbuy_id, g.target_qty,
           coalesce(sum(o.quantity), 0)::BIGINT AS ordered_qty,
           count(o.order_id) AS order_count,
           coalesce(sum(paid.amount), 0) AS paid_amount
    FROM gb_groupbuy g
    LEFT JOIN (SELECT DISTINCT * FROM gb_order WHERE status IS DISTINCT FROM 'cancelled') o USING (groupbuy_id)
    LEFT JOIN paid USING (order_id)
    WHERE g.status = 'active' AND g.target_qty IS NOT NULL AND g.end_at <= TIMESTAMP '2024-01-15'
    GROUP BY ALL
)
SELECT groupbuy_id, target_qty, ordered_qty,
       IF(ordered_qty >= target_qty, 'closed', 'cancelled') AS new_status,
       IF(ordered_qty >= target_qty, 0, order_count) AS cancelled_orders,
       IF(ordered_qty >= target_qty, 0, paid_amount)::DECIMAL(18, 2) AS refund_amount
FROM expired
