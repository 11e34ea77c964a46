SELECT CAST(date_trunc('month', order_date_key) AS DATE) AS month_start_date, COUNT(*) AS orders,
       COUNT(DISTINCT customer_id) AS active_persons,
       COUNT(DISTINCT CASE WHEN customer_order_sequence = 1 THEN customer_id END) AS new_persons
FROM fct_orders
GROUP BY 1
