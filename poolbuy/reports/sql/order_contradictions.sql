WITH orders AS (SELECT DISTINCT * FROM gb_order),
paid AS (SELECT * FROM gb_payment WHERE status = 'paid'),
sent AS (SELECT * FROM gb_fulfillment WHERE status IN ('shipped', 'delivered')),
delivered AS (SELECT * FROM gb_fulfillment WHERE status = 'delivered'),
findings AS (
    SELECT order_id, 'ordered_outside_window' AS finding
    FROM orders JOIN gb_groupbuy USING (groupbuy_id)
    WHERE ordered_at < start_at OR ordered_at >= end_at
    UNION
    SELECT order_id, 'live_in_cancelled_groupbuy'
    FROM orders o JOIN gb_groupbuy g USING (groupbuy_id)
    WHERE o.status IS DISTINCT FROM 'cancelled' AND g.status = 'cancelled'
    UNION
    SELECT order_id, 'paid_before_ordered' FROM orders JOIN paid USING (order_id) WHERE paid_at < ordered_at
    UNION
    SELECT order_id, 'sent_before_ordered' FROM orders JOIN sent USING (order_id) WHERE updated_at < ordered_at
    UNION
    SELECT order_id, 'sent_though_cancelled' FROM orders o JOIN sent USING (order_id) WHERE o.status = 'cancelled'
    UNION
    SELECT order_id, 'sent_without_payment' FROM sent ANTI JOIN paid USING (order_id)
    UNION
    SELECT order_id, 'step_after_delivery'
    FROM gb_fulfillment step JOIN delivered USING (order_id)
    WHERE step.status IN ('preparing', 'shipped') AND step.updated_at > delivered.updated_at
    UNION
    SELECT order_id, 'completed_without_delivery'
    FROM orders o ANTI JOIN delivered USING (order_id)
    WHERE o.status = 'completed'
)
SELECT order_id, groupbuy_id, member_id, finding
FROM orders JOIN findings USING (order_id)
