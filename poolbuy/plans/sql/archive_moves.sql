WITH finished AS (
    SELECT groupbuy_id, date_trunc('month', end_at)::DATE AS archive_month
    FROM gb_groupbuy
    WHERE status IN ('closed', 'cancelled') AND end_at < TIMESTAMP '2023-11-01'
), their_orders AS (
    SELECT order_id, groupbuy_id, archive_month FROM gb_order JOIN finished USING (groupbuy_id)
)
SELECT 'gb_groupbuy' AS table_name, groupbuy_id AS row_id, groupbuy_id, archive_month FROM finished
UNION
SELECT 'gb_order', * FROM their_orders
UNION
SELECT 'gb_payment', payment_id, groupbuy_id, archive_month FROM gb_payment JOIN their_orders USING (order_id)
UNION
SELECT 'gb_fulfillment', fulfillment_id, groupbuy_id, archive_month
FROM gb_fulfillment JOIN their_orders USING (order_id)
