WITH states AS (
    SELECT order_id, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS changed_at, false AS is_deleted, status
    FROM gb_order
    UNION
    SELECT order_id, change_id, changed_at, op = 'delete', CASE WHEN op <> 'delete' THEN status END
    FROM gb_order_change
), turns AS (
    SELECT * FROM states
    WINDOW in_turn AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
    QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER in_turn
        OR status IS DISTINCT FROM lag(status) OVER in_turn
)
SELECT order_id, (row_number() OVER in_turn)::INTEGER AS version_no, status, is_deleted,
       changed_at AS valid_from,
       lead(changed_at) OVER in_turn AS valid_to,
       lead(order_id) OVER in_turn IS NULL AS is_current
FROM turns
WINDOW in_turn AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
