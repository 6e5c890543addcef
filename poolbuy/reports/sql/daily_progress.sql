WITH periods AS (
    SELECT groupbuy_id, target_qty, start_at, least(end_at, TIMESTAMP '2024-01-15') AS stop_at
    FROM gb_groupbuy
    WHERE start_at < end_at AND start_at < TIMESTAMP '2024-01-15'
), calendar AS (
    SELECT *, unnest(range(start_at::DATE::TIMESTAMP, stop_at, INTERVAL 1 DAY))::DATE AS progress_date
    FROM periods
), daily AS (
    SELECT c.groupbuy_id, c.target_qty, c.progress_date, coalesce(sum(o.quantity), 0)::BIGINT AS day_qty
    FROM calendar c
    LEFT JOIN (SELECT DISTINCT * FROM gb_order WHERE status IS DISTINCT FROM 'cancelled') o
        ON o.groupbuy_id = c.groupbuy_id AND o.ordered_at::DATE = c.progress_date
        AND o.ordered_at >= c.start_at AND o.ordered_at < c.stop_at
    GROUP BY ALL
)
SELECT groupbuy_id, progress_date, day_qty,
       (sum(day_qty) OVER (PARTITION BY groupbuy_id ORDER BY progress_date))::BIGINT AS cumulative_qty,
       100 * cumulative_qty::DOUBLE / nullif(target_qty, 0) AS progress_pct
FROM daily
