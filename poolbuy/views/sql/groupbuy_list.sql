SELECT g.*, m.member_name AS organizer_name, p.product_name, s.supplier_name
FROM gb_groupbuy g
LEFT JOIN gb_member m ON m.member_id = g.organizer_id
LEFT JOIN gb_product p USING (product_id)
LEFT JOIN gb_supplier s USING (supplier_id)
