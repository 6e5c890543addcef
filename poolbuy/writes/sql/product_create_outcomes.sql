SELECT request_id, product_id,
       CASE
           WHEN product_id IS NULL OR supplier_id IS NULL OR product_name IS NULL OR unit_price IS NULL
               OR stock_qty IS NULL OR status IS NULL THEN 'missing_value'
           WHEN status <> 'active' THEN 'bad_status'
           WHEN unit_price < 0 OR stock_qty < 0 THEN 'bad_value'
           WHEN product_id IN (SELECT product_id FROM gb_product)
               OR count(*) OVER (PARTITION BY product_id) > 1 THEN 'duplicate_key'
           WHEN supplier_id NOT IN (
               SELECT supplier_id FROM gb_supplier WHERE status = 'active'
           ) THEN 'parent_not_eligible'
           ELSE 'ok'
       END AS outcome
FROM gb_create_request
WHERE target_table = 'gb_product'
