SELECT (SELECT COUNT(*) FROM dim_customers) AS customer_count,
       (SELECT COUNT(*) FROM fct_customer_rfm WHERE frequency = 1) AS one_time_customers,
       (SELECT CAST(ROUND(SUM(item_total_revenue), 2) AS DECIMAL(24,2)) FROM fct_order_items) AS total_revenue
