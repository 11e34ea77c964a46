SELECT COUNT(*) FILTER (WHERE frequency = 1) AS one_time_customers FROM fct_customer_rfm
