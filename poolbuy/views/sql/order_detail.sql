WITH paid AS (
    SELECT order_id, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM gb_payment WHERE status = 'paid')
    GROUP BY order_id
), latest AS (
    SELECT * FROM gb_fulfillment
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, fulfillment_id DESC) = 1
)
SELECT o.order_id, o.groupbuy_id, m.member_name, p.product_name, o.quantity, o.status AS order_status,
       (o.quantity::BIGINT * g.group_price)::DECIMAL(18, 2) AS order_amount,
       coalesce(paid.amount, 0)::DECIMAL(18, 2) AS paid_amount,
       (CASE WHEN o.status = 'cancelled' THEN 0 ELSE order_amount END - paid_amount)::DECIMAL(18, 2) AS balance_due,
       latest.status AS fulfillment_status,
       latest.updated_at AS fulfillment_at
FROM (SELECT DISTINCT * FROM gb_order) o
LEFT JOIN gb_groupbuy g USING (groupbuy_id)
LEFT JOIN gb_member m USING (member_id)
LEFT JOIN gb_product p USING (product_id)
LEFT JOIN paid USING (order_id)
LEFT JOIN latest USING (order_id)
