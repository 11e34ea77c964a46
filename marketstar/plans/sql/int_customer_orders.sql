SELECT c.customer_id,
       COUNT(DISTINCT o.order_id) AS order_count,
       CAST(SUM(r.order_total_revenue) AS DECIMAL(33,2)) AS total_revenue,
       CAST(SUM(r.order_total_revenue) AS DOUBLE) / COUNT(DISTINCT o.order_id) AS avg_order_value,
       MIN(o.order_purchase_timestamp) AS first_order_date,
       MAX(o.order_purchase_timestamp) AS last_order_date
FROM stg_orders o
JOIN stg_customers c ON c.customer_order_id = o.customer_order_id
JOIN int_order_revenue r ON r.order_id = o.order_id
WHERE o.order_status NOT IN ('canceled', 'unavailable')
GROUP BY c.customer_id
