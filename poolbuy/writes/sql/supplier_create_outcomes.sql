SELECT request_id, supplier_id,
       CASE
           WHEN supplier_id IS NULL OR supplier_name IS NULL OR status IS NULL THEN 'missing_value'
           WHEN status <> 'active' THEN 'bad_status'
           WHEN supplier_id IN (SELECT supplier_id FROM gb_supplier)
               OR count(*) OVER (PARTITION BY supplier_id) > 1 THEN 'duplicate_key'
           ELSE 'ok'
       END AS outcome
FROM gb_create_request
WHERE target_table = 'gb_supplier'
