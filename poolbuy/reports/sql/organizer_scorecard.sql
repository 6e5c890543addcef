WITH orders AS (
    SELECT DISTINCT * FROM gb_order WHERE status IS DISTINCT FROM 'cancelled'
), groupbuys AS (
    SELECT g.*,
           g.end_at <= TIMESTAMP '2024-01-15' AND g.target_qty IS NOT NULL AS has_ended,
           (SELECT coalesce(sum(quantity), 0)::BIGINT FROM orders o WHERE o.groupbuy_id = g.groupbuy_id) AS qty
    FROM gb_groupbuy g
    WHERE g.organizer_id IS NOT NULL
), buyers AS (
    SELECT g.organizer_id, o.member_id, count(DISTINCT groupbuy_id) AS joined
    FROM orders o
    JOIN gb_groupbuy g USING (groupbuy_id)
    WHERE o.member_id IS NOT NULL
    GROUP BY ALL
), cards AS (
    SELECT g.organizer_id,
           count(*) AS groupbuy_count,
           count(*) FILTER (has_ended) AS ended_count,
           avg((qty >= target_qty)::INTEGER) FILTER (has_ended) AS success_rate,
           (SELECT count(*) FROM buyers b WHERE b.organizer_id = g.organizer_id) AS buyer_count,
           (SELECT count(*) FROM buyers b WHERE b.organizer_id = g.organizer_id AND joined > 1)
               AS repeat_buyer_count,
           coalesce(sum(qty * group_price), 0)::DECIMAL(18, 2) AS order_amount
    FROM groupbuys g
    GROUP BY g.organizer_id
)
SELECT *, rank() OVER (ORDER BY order_amount DESC) AS amount_rank FROM cards
