WITH queue AS (
    SELECT o.order_id, p.product_id, g.groupbuy_id, o.quantity,
           coalesce(p.stock_qty, 0) - (sum(o.quantity) OVER in_turn - o.quantity) AS stock_left
    FROM (SELECT DISTINCT * FROM gb_order) o
    JOIN gb_groupbuy g USING (groupbuy_id)
    JOIN gb_product p USING (product_id)
    WHERE o.status IN ('pending', 'confirmed') AND o.quantity > 0 AND g.status = 'active'
    WINDOW in_turn AS (PARTITION BY p.product_id ORDER BY o.ordered_at NULLS LAST, o.order_id)
)
SELECT order_id, product_id, groupbuy_id, quantity,
       least(quantity, greatest(stock_left, 0))::INTEGER AS allocated_qty,
       quantity - allocated_qty AS short_qty
FROM queue
