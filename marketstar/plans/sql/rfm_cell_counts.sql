SELECT recency_score, frequency_score, monetary_score, COUNT(*) AS persons,
       CAST(SUM(monetary) AS DECIMAL(38,2)) AS monetary, MIN(customer_segment) AS customer_segment
FROM fct_customer_rfm
GROUP BY recency_score, frequency_score, monetary_score
