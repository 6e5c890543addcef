WITH RECURSIVE orders AS (
    SELECT DISTINCT * FROM gb_order WHERE status IS DISTINCT FROM 'cancelled'
), paid AS (
    SELECT order_id, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM gb_payment WHERE status = 'paid')
    GROUP BY order_id
), stakes AS (
    SELECT groupbuy_id, member_id, sum(quantity) AS quantity, coalesce(sum(amount), 0) > 0 AS has_paid
    FROM orders LEFT JOIN paid USING (order_id)
    WHERE ordered_at + INTERVAL 48 HOURS <= TIMESTAMP '2024-01-15'
      AND groupbuy_id IS NOT NULL AND member_id IS NOT NULL AND quantity > 0
    GROUP BY groupbuy_id, member_id
), unpaid AS (
    SELECT * FROM stakes QUALIFY NOT has_paid AND avg(has_paid::INT) OVER (PARTITION BY member_id) <= 0.25
), market AS (
    SELECT greatest(count(DISTINCT member_id), 1000) AS buyers,
           (SELECT count(DISTINCT member_id) FROM unpaid) AS non_payers
    FROM stakes
), telling AS (
    SELECT groupbuy_id, member_id, size / buyers AS reach, reach * non_payers AS by_chance
    FROM market, unpaid JOIN (SELECT groupbuy_id, count(*) AS size FROM stakes GROUP BY ALL) USING (groupbuy_id)
    QUALIFY by_chance < 20 OR count(*) OVER (PARTITION BY groupbuy_id) > by_chance + 4 * sqrt(by_chance)
), ties AS (
    SELECT a.member_id, b.member_id AS other_id
    FROM telling a JOIN telling b ON a.groupbuy_id = b.groupbuy_id AND a.member_id <> b.member_id
    GROUP BY ALL HAVING count(*) >= 2
), reachable(member_id, other_id) AS (
    SELECT member_id, member_id FROM ties
    UNION
    SELECT r.member_id, t.other_id FROM reachable r JOIN ties t ON t.member_id = r.other_id
), chains AS (
    SELECT *, count(*) OVER (PARTITION BY ring_id) AS size
    FROM (SELECT member_id, min(other_id) AS ring_id FROM reachable GROUP BY member_id)
), turnouts AS (
    SELECT ring_id, size, groupbuy_id, reach, count(*) AS came FROM telling JOIN chains USING (member_id) GROUP BY ALL
), proven AS (
    SELECT ring_id
    FROM market, turnouts
    WHERE came > greatest(1, size * reach)
    GROUP BY ring_id, size, non_payers
    HAVING sum(came * ln(came / (size * reach)) + ln(least(size * reach, 1))
               + IF(came < size, (size - came) * ln((1 - came / size) / (1 - reach)), 0))
           >= size * (1 + ln(non_payers / size)) - ln(0.01)
), rings AS (
    SELECT groupbuy_id, ring_id, count(*) AS members, sum(quantity) AS quantity,
           count(*) FILTER (status IS DISTINCT FROM 'active') AS dormant
    FROM unpaid
    JOIN chains USING (member_id)
    JOIN proven USING (ring_id)
    LEFT JOIN gb_member USING (member_id)
    GROUP BY groupbuy_id, ring_id HAVING count(*) >= 2
), totals AS (
    SELECT groupbuy_id, organizer_id, status, target_qty, ordered_qty, non_payer_qty,
           first(ring_id ORDER BY quantity DESC, ring_id) AS ring_id,
           coalesce(sum(members), 0)::BIGINT AS ring_members,
           coalesce(sum(dormant), 0)::BIGINT AS dormant_members,
           coalesce(sum(quantity), 0)::BIGINT AS ring_qty
    FROM gb_groupbuy
    JOIN (SELECT groupbuy_id, sum(quantity)::BIGINT AS ordered_qty FROM orders GROUP BY ALL) USING (groupbuy_id)
    JOIN (SELECT groupbuy_id, sum(quantity)::BIGINT AS non_payer_qty FROM unpaid GROUP BY ALL) USING (groupbuy_id)
    LEFT JOIN rings USING (groupbuy_id)
    GROUP BY groupbuy_id, organizer_id, status, target_qty, ordered_qty, non_payer_qty
)
SELECT *,
       ring_qty / greatest(ordered_qty, non_payer_qty) AS ring_share,
       (ordered_qty >= target_qty AND ordered_qty - ring_qty < target_qty) IS TRUE AS decides_target,
       decides_target OR ring_share >= 0.05 AS is_inflated
FROM totals
