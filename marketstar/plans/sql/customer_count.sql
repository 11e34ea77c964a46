SELECT COUNT(*) AS customer_count FROM dim_customers
