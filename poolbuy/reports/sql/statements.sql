WITH orders AS (
    SELECT DISTINCT * FROM gb_order WHERE member_id IS NOT NULL
), entries AS (
    SELECT o.member_id, 'charge' AS entry_type, o.order_id AS entry_id, o.order_id, o.ordered_at AS entry_at,
           (o.quantity::BIGINT * g.group_price)::DECIMAL(18, 2) AS amount
    FROM orders o
    JOIN gb_groupbuy g USING (groupbuy_id)
    WHERE o.status IS DISTINCT FROM 'cancelled'
    UNION ALL
    SELECT o.member_id, 'payment', p.payment_id, o.order_id, p.paid_at, -p.amount
    FROM (SELECT DISTINCT * FROM gb_payment WHERE status = 'paid') p
    JOIN orders o USING (order_id)
)
SELECT *, (sum(amount) OVER to_date)::DECIMAL(18, 2) AS balance
FROM entries
WHERE amount IS NOT NULL
WINDOW to_date AS (PARTITION BY member_id ORDER BY entry_at NULLS FIRST, entry_type = 'payment', entry_id)
