SELECT payment_id, order_id, amount, paid_at,
       lag(payment_id) OVER charges AS previous_payment_id,
       lag(paid_at) OVER charges AS previous_paid_at
FROM (SELECT DISTINCT * FROM gb_payment)
WHERE status = 'paid' AND amount > 0 AND order_id IS NOT NULL AND paid_at IS NOT NULL
WINDOW charges AS (PARTITION BY order_id, amount ORDER BY paid_at, payment_id)
QUALIFY paid_at <= previous_paid_at + INTERVAL 600 SECOND
