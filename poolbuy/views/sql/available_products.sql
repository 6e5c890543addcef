SELECT p.product_id, p.product_name, p.unit_price, p.stock_qty
FROM gb_product p
JOIN gb_supplier s USING (supplier_id)
WHERE p.status = 'active' AND p.stock_qty > 0 AND s.status = 'active'
