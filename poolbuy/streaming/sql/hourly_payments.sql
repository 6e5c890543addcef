SELECT date_trunc('hour', paid_at) AS hour_start,
       count(*) FILTER (status = 'paid') AS paid_count,
       count(*) FILTER (status = 'failed') AS failed_count,
       coalesce(sum(amount) FILTER (status = 'paid'), 0)::DECIMAL(18, 2) AS paid_amount,
       count(*) FILTER (status = 'failed') / count(*) AS failure_rate
FROM (SELECT DISTINCT * FROM gb_payment)
WHERE paid_at IS NOT NULL AND status IN ('paid', 'failed')
GROUP BY hour_start
