WITH totals AS (
    SELECT g.groupbuy_id, p.product_name, g.status, g.target_qty,
           coalesce(sum(o.quantity), 0)::BIGINT AS ordered_qty,
           count(DISTINCT o.member_id) AS participant_count
    FROM gb_groupbuy g
    LEFT JOIN gb_product p USING (product_id)
    LEFT JOIN (SELECT DISTINCT * FROM gb_order WHERE status IS DISTINCT FROM 'cancelled') o USING (groupbuy_id)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN target_qty IS NOT NULL THEN greatest(target_qty - ordered_qty, 0) END AS remaining_qty,
       100 * ordered_qty::DOUBLE / nullif(target_qty, 0) AS progress_pct,
       ordered_qty >= target_qty AS target_reached
FROM totals
