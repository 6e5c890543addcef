WITH paid AS (
    SELECT order_id, min(paid_at) AS first_paid_at FROM gb_payment WHERE status = 'paid' GROUP BY order_id
)
SELECT o.order_id, o.member_id, o.groupbuy_id, o.ordered_at + INTERVAL 48 HOUR AS due_at, first_paid_at
FROM (SELECT DISTINCT * FROM gb_order WHERE status IS DISTINCT FROM 'cancelled') o
LEFT JOIN paid USING (order_id)
WHERE due_at <= TIMESTAMP '2024-01-15' AND (first_paid_at IS NULL OR first_paid_at > due_at)
