WITH payments AS (
    SELECT DISTINCT * FROM gb_payment WHERE status = 'paid'
), steps AS (
    SELECT date_trunc('month', o.ordered_at)::DATE AS order_month,
           o.status IS DISTINCT FROM 'cancelled' AS is_live,
           (SELECT coalesce(sum(amount), 0) FROM payments p WHERE p.order_id = o.order_id)
               >= o.quantity::BIGINT * g.group_price AS is_paid,
           o.order_id IN (SELECT order_id FROM gb_fulfillment WHERE status IN ('shipped', 'delivered')) AS is_sent,
           o.order_id IN (SELECT order_id FROM gb_fulfillment WHERE status = 'delivered') AS is_delivered
    FROM (SELECT DISTINCT * FROM gb_order) o
    LEFT JOIN gb_groupbuy g USING (groupbuy_id)
)
SELECT order_month,
       count(*) AS placed_count,
       count(*) FILTER (is_live) AS live_count,
       count(*) FILTER (is_live AND is_paid) AS paid_count,
       count(*) FILTER (is_live AND is_paid AND is_sent) AS sent_count,
       count(*) FILTER (is_live AND is_paid AND is_sent AND is_delivered) AS delivered_count
FROM steps
GROUP BY order_month
