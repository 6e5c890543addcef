WITH deliveries AS (
    SELECT order_id, min(updated_at) AS delivered_at FROM gb_fulfillment WHERE status = 'delivered' GROUP BY ALL
), waits AS (
    SELECT p.supplier_id, (epoch_us(d.delivered_at) - epoch_us(g.end_at)) / 1e6 / 86400 AS days
    FROM (SELECT DISTINCT * FROM gb_order) o
    JOIN deliveries d USING (order_id)
    JOIN gb_groupbuy g USING (groupbuy_id)
    JOIN gb_product p USING (product_id)
)
SELECT supplier_id,
       count(*) AS delivered_count,
       avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
       max(days) AS max_days
FROM waits
WHERE supplier_id IS NOT NULL AND days IS NOT NULL
GROUP BY supplier_id
