WITH RECURSIVE regulars AS (
    SELECT o.member_id, g.organizer_id
    FROM gb_order o
    JOIN gb_groupbuy g USING (groupbuy_id)
    WHERE o.status IS DISTINCT FROM 'cancelled' AND o.member_id <> g.organizer_id
    GROUP BY o.member_id, g.organizer_id
    HAVING count(DISTINCT groupbuy_id) >= 3
), links(member_id, neighbour_id) AS (
    SELECT * FROM (
        SELECT member_id, organizer_id FROM regulars UNION SELECT organizer_id, member_id FROM regulars
    )
), reached(member_id, origin_id) AS (
    SELECT member_id, member_id FROM links
    UNION
    SELECT l.neighbour_id, r.origin_id
    FROM reached r
    JOIN links l USING (member_id)
    WHERE r.origin_id < l.neighbour_id
)
SELECT member_id, min(origin_id) AS circle_id, count(*) OVER (PARTITION BY min(origin_id)) AS circle_size
FROM reached
GROUP BY member_id
