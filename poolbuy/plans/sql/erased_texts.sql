WITH departing AS (
    SELECT member_id
    FROM gb_member
    WHERE status = 'inactive'
      AND member_id IN (SELECT member_id FROM gb_delete_request WHERE target_table = 'gb_member')
), their_orders AS (
    SELECT order_id, min(member_id) AS owner_id
    FROM (SELECT order_id, member_id FROM gb_order UNION SELECT order_id, member_id FROM gb_order_change)
    JOIN departing USING (member_id)
    GROUP BY order_id
), texts(table_name, row_id, member_id, text) AS (
    SELECT 'gb_member', member_id, member_id, member_name FROM gb_member JOIN departing USING (member_id)
    UNION
    SELECT 'gb_create_request', request_id, member_id, member_name
    FROM gb_create_request JOIN departing USING (member_id)
    UNION
    SELECT 'gb_order', order_id, owner_id, note FROM gb_order JOIN their_orders USING (order_id)
    UNION
    SELECT 'gb_order_change', change_id, owner_id, note FROM gb_order_change JOIN their_orders USING (order_id)
)
SELECT table_name, row_id, member_id, length(text)::INT AS erased_chars FROM texts WHERE text <> '[erased]'
