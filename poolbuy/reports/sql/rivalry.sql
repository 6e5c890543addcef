WITH contenders AS (
    SELECT * FROM gb_groupbuy
    WHERE product_id IS NOT NULL AND start_at < end_at AND status IS DISTINCT FROM 'cancelled'
)
SELECT g.groupbuy_id, g.product_id, g.group_price,
       count(r.groupbuy_id) AS rival_count,
       min(r.group_price) AS best_rival_price,
       coalesce(min(r.group_price) < g.group_price, false) AS is_undercut
FROM contenders g
LEFT JOIN contenders r
    ON r.product_id = g.product_id AND r.groupbuy_id <> g.groupbuy_id
    AND r.start_at < g.end_at AND r.end_at > g.start_at
GROUP BY g.groupbuy_id, g.product_id, g.group_price
