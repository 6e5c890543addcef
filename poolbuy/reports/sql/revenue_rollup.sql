WITH paid AS (
    SELECT order_id, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM gb_payment WHERE status = 'paid')
    GROUP BY order_id
), orders AS (
    SELECT p.supplier_id, g.product_id, date_trunc('month', o.ordered_at)::DATE AS order_month,
           o.member_id, o.quantity, g.group_price, paid.amount
    FROM (SELECT DISTINCT * FROM gb_order WHERE status IS DISTINCT FROM 'cancelled') o
    LEFT JOIN gb_groupbuy g USING (groupbuy_id)
    LEFT JOIN gb_product p USING (product_id)
    LEFT JOIN paid USING (order_id)
)
SELECT CASE grouping(supplier_id, product_id, order_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'product' WHEN 3 THEN 'supplier' ELSE 'total'
       END AS level,
       supplier_id, product_id, order_month,
       count(*) AS order_count,
       count(DISTINCT member_id) AS buyer_count,
       coalesce(sum(quantity), 0)::BIGINT AS ordered_qty,
       coalesce(sum(quantity::BIGINT * group_price), 0)::DECIMAL(18, 2) AS order_amount,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS paid_amount
FROM orders
GROUP BY ROLLUP (supplier_id, product_id, order_month)
HAVING count(*) > 0
