WITH paid AS (
    SELECT order_id, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM gb_payment WHERE status = 'paid' AND order_id IS NOT NULL)
    GROUP BY order_id
)
SELECT coalesce(o.order_id, paid.order_id) AS order_id,
       CASE
           WHEN o.order_id IS NULL OR o.status = 'cancelled' THEN 0
           ELSE o.quantity::BIGINT * g.group_price
       END::DECIMAL(18, 2) AS due_amount,
       coalesce(paid.amount, 0)::DECIMAL(18, 2) AS paid_amount,
       (due_amount - paid_amount)::DECIMAL(18, 2) AS balance_due,
       CASE
           WHEN o.order_id IS NULL THEN 'unknown_order'
           WHEN due_amount IS NULL THEN 'unpriced'
           WHEN balance_due < 0 THEN 'refund_owed'
           WHEN paid_amount = 0 THEN 'unpaid'
           ELSE 'underpaid'
       END AS finding
FROM (SELECT DISTINCT * FROM gb_order) o
FULL JOIN paid ON paid.order_id = o.order_id
LEFT JOIN gb_groupbuy g USING (groupbuy_id)
WHERE balance_due IS DISTINCT FROM 0
