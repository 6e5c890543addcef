SELECT * FROM gb_product WHERE status = 'active'
