SELECT l.customer_id, l.customer_city, l.customer_state, l.customer_zip_code_prefix,
       i.order_count, i.total_revenue, i.avg_order_value, i.first_order_date, i.last_order_date,
       COALESCE(i.order_count > 1, FALSE) AS is_repeat_customer
FROM (
    SELECT c.customer_id, c.customer_city, c.customer_state, c.customer_zip_code_prefix,
           ROW_NUMBER() OVER (PARTITION BY c.customer_id
                              ORDER BY o.order_purchase_timestamp DESC, o.order_id DESC) AS pick
    FROM stg_orders o
    JOIN stg_customers c ON c.customer_order_id = o.customer_order_id
) l
LEFT JOIN int_customer_orders i ON i.customer_id = l.customer_id
WHERE l.pick = 1
