WITH requests AS (
    SELECT min(request_id) AS request_id, product_id
    FROM gb_delete_request
    WHERE target_table = 'gb_product'
    GROUP BY product_id
)
SELECT r.*,
       CASE
           WHEN t.product_id IS NULL THEN 'not_found'
           WHEN t.status IS DISTINCT FROM 'inactive' THEN 'bad_status'
           WHEN t.product_id IN (SELECT product_id FROM gb_groupbuy) THEN 'referenced'
           ELSE 'ok'
       END AS outcome
FROM requests r
LEFT JOIN gb_product t ON t.product_id = r.product_id
