SELECT COUNT(*) AS persons, CAST(SUM(monetary) AS DECIMAL(38,2)) AS lifetime_value
FROM fct_customer_rfm
WHERE customer_segment = 'At Risk (High Value)'
