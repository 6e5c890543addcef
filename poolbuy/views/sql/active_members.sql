SELECT * FROM gb_member WHERE status = 'active'
