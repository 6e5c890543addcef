WITH monthly AS (
    SELECT date_trunc('month', o.ordered_at)::DATE AS order_month, p.product_id, p.product_name,
           sum(o.quantity)::BIGINT AS ordered_qty
    FROM (SELECT DISTINCT * FROM gb_order WHERE status IS DISTINCT FROM 'cancelled') o
    JOIN gb_groupbuy g USING (groupbuy_id)
    JOIN gb_product p USING (product_id)
    WHERE o.ordered_at IS NOT NULL AND o.quantity IS NOT NULL
    GROUP BY ALL
)
SELECT m.order_month,
       (row_number() OVER ranking)::INTEGER AS rank_no,
       m.product_id, m.product_name, m.ordered_qty,
       coalesce(earlier.ordered_qty, 0) AS previous_qty
FROM monthly m
LEFT JOIN monthly earlier
    ON earlier.product_id = m.product_id AND earlier.order_month = m.order_month - INTERVAL 1 MONTH
WINDOW ranking AS (PARTITION BY m.order_month ORDER BY m.ordered_qty DESC, m.product_id)
QUALIFY rank_no <= 10
