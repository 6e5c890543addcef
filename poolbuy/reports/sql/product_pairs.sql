WITH purchases AS (
    SELECT DISTINCT o.member_id, g.product_id
    FROM gb_order o
    JOIN gb_groupbuy g USING (groupbuy_id)
    WHERE o.status IS DISTINCT FROM 'cancelled' AND o.member_id IS NOT NULL AND g.product_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers FROM purchases
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       count(*) AS pair_buyers, a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT member_id) FROM purchases) / (a.buyers * b.buyers) AS lift
FROM counted a
JOIN counted b ON a.member_id = b.member_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING count(*) >= 5
