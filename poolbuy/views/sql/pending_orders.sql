SELECT DISTINCT * FROM gb_order WHERE status = 'pending'
