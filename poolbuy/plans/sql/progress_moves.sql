WITH orders AS (
    SELECT DISTINCT order_id, groupbuy_id, member_id, quantity, status,
           true AS is_old, order_id NOT IN (SELECT order_id FROM gb_order_change) AS is_new
    FROM gb_order
    UNION ALL
    SELECT DISTINCT order_id, groupbuy_id, member_id, quantity, status, false, true
    FROM gb_order_change
    WHERE op <> 'delete' AND change_id IN (SELECT max(change_id) FROM gb_order_change GROUP BY order_id)
), totals AS (
    SELECT g.groupbuy_id, g.target_qty,
           coalesce(sum(quantity) FILTER (is_old), 0)::BIGINT AS old_qty,
           coalesce(sum(quantity) FILTER (is_new), 0)::BIGINT AS new_qty,
           count(DISTINCT member_id) FILTER (is_old) AS old_participants,
           count(DISTINCT member_id) FILTER (is_new) AS new_participants
    FROM gb_groupbuy g
    JOIN orders o USING (groupbuy_id)
    WHERE o.status IS DISTINCT FROM 'cancelled'
    GROUP BY ALL
)
SELECT groupbuy_id, old_qty, new_qty, old_participants, new_participants,
       CASE
           WHEN old_qty < target_qty AND target_qty <= new_qty THEN 'reached'
           WHEN new_qty < target_qty AND target_qty <= old_qty THEN 'lost'
           ELSE 'none'
       END AS crossing
FROM totals
WHERE old_qty <> new_qty OR old_participants <> new_participants
