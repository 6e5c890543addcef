WITH merged AS (
    SELECT order_id, groupbuy_id, quantity, status FROM gb_order ANTI JOIN gb_order_change USING (order_id)
    UNION
    SELECT order_id, groupbuy_id, quantity, status
    FROM gb_order_change
    WHERE op <> 'delete' AND change_id IN (SELECT max(change_id) FROM gb_order_change GROUP BY order_id)
), settled AS (
    SELECT groupbuy_id, IF(coalesce(sum(quantity), 0) >= target_qty, 'closed', 'cancelled') AS new_status
    FROM gb_groupbuy g LEFT JOIN (FROM merged WHERE status IS DISTINCT FROM 'cancelled') USING (groupbuy_id)
    WHERE g.status = 'active' AND target_qty IS NOT NULL AND end_at <= TIMESTAMP '2024-01-29'
    GROUP BY groupbuy_id, target_qty
), paid AS (
    SELECT order_id, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM gb_payment WHERE status = 'paid')
    GROUP BY order_id
), balances AS (
    SELECT groupbuy_id, coalesce(new_status, g.status) AS status, new_status IS NOT NULL AS was_settled, order_id,
           IF(o.status = 'cancelled' OR new_status = 'cancelled', 0, quantity) AS units,
           IF(o.status = 'cancelled' OR new_status = 'cancelled', 0, quantity::BIGINT * group_price)
               - coalesce(amount, 0) AS balance_due
    FROM gb_groupbuy g
    LEFT JOIN settled USING (groupbuy_id)
    LEFT JOIN merged o USING (groupbuy_id)
    LEFT JOIN paid USING (order_id)
)
SELECT groupbuy_id, status, was_settled,
       coalesce(sum(units), 0)::BIGINT AS ordered_qty,
       coalesce(sum(balance_due) FILTER (balance_due > 0), 0)::DECIMAL(18, 2) AS to_collect,
       coalesce(-sum(balance_due) FILTER (balance_due < 0), 0)::DECIMAL(18, 2) AS to_refund,
       count(order_id) FILTER (balance_due IS NULL) AS unpriced_orders
FROM balances
GROUP BY groupbuy_id, status, was_settled
