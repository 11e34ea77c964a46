SELECT c.customer_state, COUNT(*) AS delivered_orders,
       COUNT(*) FILTER (WHERE f.is_on_time_delivery) AS on_time_orders,
       CAST(COUNT(*) FILTER (WHERE f.is_on_time_delivery) AS DOUBLE) / COUNT(*) AS on_time_rate,
       AVG(f.delivery_days) AS avg_delivery_days,
       AVG(f.delivery_vs_estimate_days) AS avg_days_vs_estimate
FROM fct_orders f
JOIN stg_customers c ON c.customer_order_id = f.customer_order_id
WHERE f.order_delivered_customer_date IS NOT NULL
GROUP BY c.customer_state
