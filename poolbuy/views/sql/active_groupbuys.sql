SELECT * FROM gb_groupbuy WHERE status = 'active'
