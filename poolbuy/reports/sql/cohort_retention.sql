WITH orders AS (
    SELECT member_id, ordered_at,
           date_trunc('month', min(ordered_at) OVER (PARTITION BY member_id))::DATE AS cohort_month
    FROM gb_order
    WHERE status IS DISTINCT FROM 'cancelled' AND member_id IS NOT NULL AND ordered_at IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT member_id) AS cohort_size FROM orders GROUP BY ALL
)
SELECT cohort_month,
       date_diff('month', cohort_month, ordered_at::DATE)::INTEGER AS months_since,
       cohort_size,
       count(DISTINCT member_id) AS active_members,
       count(DISTINCT member_id) / cohort_size AS retention
FROM orders
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
