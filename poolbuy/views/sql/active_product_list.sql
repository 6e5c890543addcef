SELECT p.product_id, p.product_name, p.unit_price, s.supplier_name
FROM gb_product p
JOIN gb_supplier s USING (supplier_id)
WHERE p.status = 'active'
