SELECT 'gb_member' AS table_name, count(*) AS source_rows, count(DISTINCT t) AS row_count FROM gb_member t
UNION ALL SELECT 'gb_supplier', count(*), count(DISTINCT t) FROM gb_supplier t
UNION ALL SELECT 'gb_product', count(*), count(DISTINCT t) FROM gb_product t
UNION ALL SELECT 'gb_groupbuy', count(*), count(DISTINCT t) FROM gb_groupbuy t
UNION ALL SELECT 'gb_order', count(*), count(DISTINCT t) FROM gb_order t
UNION ALL SELECT 'gb_payment', count(*), count(DISTINCT t) FROM gb_payment t
UNION ALL SELECT 'gb_fulfillment', count(*), count(DISTINCT t) FROM gb_fulfillment t
