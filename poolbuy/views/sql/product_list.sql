SELECT p.*, s.supplier_name, s.status AS supplier_status
FROM gb_product p
LEFT JOIN gb_supplier s USING (supplier_id)
