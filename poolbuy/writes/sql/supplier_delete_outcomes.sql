WITH requests AS (
    SELECT min(request_id) AS request_id, supplier_id
    FROM gb_delete_request
    WHERE target_table = 'gb_supplier'
    GROUP BY supplier_id
)
SELECT r.*,
       CASE
           WHEN t.supplier_id IS NULL THEN 'not_found'
           WHEN t.status IS DISTINCT FROM 'inactive' THEN 'bad_status'
           WHEN t.supplier_id IN (SELECT supplier_id FROM gb_product) THEN 'referenced'
           ELSE 'ok'
       END AS outcome
FROM requests r
LEFT JOIN gb_supplier t ON t.supplier_id = r.supplier_id
