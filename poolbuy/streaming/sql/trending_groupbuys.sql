WITH sightings AS (
    SELECT time_bucket(INTERVAL 6 HOUR, ordered_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
           groupbuy_id, member_id
    FROM gb_order
    WHERE status IS DISTINCT FROM 'cancelled'
      AND groupbuy_id IS NOT NULL AND member_id IS NOT NULL AND ordered_at IS NOT NULL
), counts AS (
    SELECT window_start, groupbuy_id, count(DISTINCT member_id) AS buyer_count FROM sightings GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY buyer_count DESC, groupbuy_id))::INTEGER AS rank_no,
       groupbuy_id, buyer_count
FROM counts
QUALIFY rank_no <= 5
