SELECT p.supplier_id, s.supplier_name, p.product_id, p.product_name,
       count(DISTINCT g.groupbuy_id) AS groupbuy_count,
       count(*) AS order_count,
       sum(o.quantity)::BIGINT AS waiting_qty,
       min(g.end_at) AS oldest_end_at
FROM (SELECT DISTINCT * FROM gb_order) o
JOIN gb_groupbuy g USING (groupbuy_id)
JOIN gb_product p USING (product_id)
LEFT JOIN gb_supplier s USING (supplier_id)
WHERE o.status = 'confirmed' AND o.quantity > 0 AND g.status = 'closed'
  AND NOT EXISTS (
      SELECT * FROM gb_fulfillment f WHERE f.order_id = o.order_id AND f.status IN ('shipped', 'delivered')
  )
GROUP BY ALL
