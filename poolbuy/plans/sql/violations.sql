WITH checked(table_name, id, has_null, has_unknown_status) AS (
    SELECT 'gb_member', member_id, member_name IS NULL OR status IS NULL, status NOT IN ('active', 'inactive')
    FROM gb_member
    UNION ALL
    SELECT 'gb_supplier', supplier_id, supplier_name IS NULL OR status IS NULL,
           status NOT IN ('active', 'inactive')
    FROM gb_supplier
    UNION ALL
    SELECT 'gb_product', product_id,
           supplier_id IS NULL OR product_name IS NULL OR unit_price IS NULL OR stock_qty IS NULL
               OR status IS NULL,
           status NOT IN ('active', 'inactive')
    FROM gb_product
    UNION ALL
    SELECT 'gb_groupbuy', groupbuy_id,
           organizer_id IS NULL OR product_id IS NULL OR target_qty IS NULL OR group_price IS NULL
               OR start_at IS NULL OR end_at IS NULL OR status IS NULL,
           status NOT IN ('active', 'closed', 'cancelled')
    FROM gb_groupbuy
    UNION ALL
    SELECT 'gb_order', order_id, groupbuy_id IS NULL OR member_id IS NULL OR quantity IS NULL OR status IS NULL,
           status NOT IN ('pending', 'confirmed', 'completed', 'cancelled')
    FROM gb_order
    UNION ALL
    SELECT 'gb_payment', payment_id, order_id IS NULL OR amount IS NULL OR status IS NULL,
           status NOT IN ('paid', 'failed')
    FROM gb_payment
    UNION ALL
    SELECT 'gb_fulfillment', fulfillment_id, order_id IS NULL OR updated_at IS NULL OR status IS NULL,
           status NOT IN ('preparing', 'shipped', 'delivered')
    FROM gb_fulfillment
), counts AS (
    SELECT table_name,
           count(*) FILTER (has_null) AS null_value,
           count(id) - count(DISTINCT id) AS duplicate_key,
           count(*) FILTER (has_unknown_status) AS unknown_status
    FROM unnest([
        'gb_member', 'gb_supplier', 'gb_product', 'gb_groupbuy', 'gb_order', 'gb_payment', 'gb_fulfillment'
    ]) AS tables(table_name)
    LEFT JOIN checked USING (table_name)
    GROUP BY table_name
)
SELECT * FROM counts UNPIVOT (violations FOR rule IN (null_value, duplicate_key, unknown_status))
UNION ALL
SELECT 'gb_product', 'orphan_supplier_id', count(supplier_id)
FROM gb_product ANTI JOIN gb_supplier USING (supplier_id)
UNION ALL
SELECT 'gb_groupbuy', 'orphan_organizer_id', count(organizer_id)
FROM gb_groupbuy ANTI JOIN gb_member ON member_id = organizer_id
UNION ALL
SELECT 'gb_groupbuy', 'orphan_product_id', count(product_id)
FROM gb_groupbuy ANTI JOIN gb_product USING (product_id)
UNION ALL
SELECT 'gb_order', 'orphan_groupbuy_id', count(groupbuy_id)
FROM gb_order ANTI JOIN gb_groupbuy USING (groupbuy_id)
UNION ALL
SELECT 'gb_order', 'orphan_member_id', count(member_id)
FROM gb_order ANTI JOIN gb_member USING (member_id)
UNION ALL
SELECT 'gb_payment', 'orphan_order_id', count(order_id)
FROM gb_payment ANTI JOIN gb_order USING (order_id)
UNION ALL
SELECT 'gb_fulfillment', 'orphan_order_id', count(order_id)
FROM gb_fulfillment ANTI JOIN gb_order USING (order_id)
