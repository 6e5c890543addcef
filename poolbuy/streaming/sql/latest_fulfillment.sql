SELECT order_id, fulfillment_id, status AS fulfillment_status, updated_at AS fulfillment_at,
       min(updated_at) FILTER (status = 'delivered') OVER (PARTITION BY order_id) AS first_delivered_at
FROM gb_fulfillment
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, fulfillment_id DESC) = 1
