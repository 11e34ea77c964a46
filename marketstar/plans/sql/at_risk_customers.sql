SELECT CAST(ROW_NUMBER() OVER (ORDER BY r.monetary DESC, r.customer_id) AS INTEGER) AS value_rank,
       r.customer_id, r.monetary, r.frequency, r.recency_days, d.customer_city, d.customer_state
FROM fct_customer_rfm r
LEFT JOIN dim_customers d ON d.customer_id = r.customer_id
WHERE r.customer_segment = 'At Risk (High Value)'
