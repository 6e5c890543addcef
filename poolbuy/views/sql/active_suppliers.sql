SELECT * FROM gb_supplier WHERE status = 'active'
