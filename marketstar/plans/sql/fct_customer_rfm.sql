SELECT customer_id, recency_days, frequency, monetary, recency_score, frequency_score, monetary_score,
       recency_score + frequency_score + monetary_score AS rfm_total,
       CASE WHEN recency_score >= 3 AND frequency_score >= 2 AND monetary_score >= 3 THEN 'Champions'
            WHEN recency_score >= 3 AND frequency_score >= 2 THEN 'Needs Attention'
            WHEN recency_score >= 3 AND monetary_score >= 3 THEN 'High-Value New'
            WHEN recency_score >= 3 THEN 'New / Promising'
            WHEN monetary_score >= 3 AND frequency_score >= 2 THEN 'At Risk (High Value)'
            WHEN monetary_score >= 3 THEN 'At Risk'
            ELSE 'Lost / Low Value' END AS customer_segment
FROM (
    SELECT customer_id, recency_days, frequency, monetary,
           CAST(NTILE(4) OVER (ORDER BY recency_days DESC NULLS LAST, customer_id) AS INTEGER) AS recency_score,
           CAST(CASE WHEN frequency >= 4 THEN 4 WHEN frequency = 3 THEN 3
                     WHEN frequency = 2 THEN 2 ELSE 1 END AS INTEGER) AS frequency_score,
           CAST(NTILE(4) OVER (ORDER BY monetary NULLS LAST, customer_id) AS INTEGER) AS monetary_score
    FROM (
        SELECT customer_id,
               CAST(date_diff('day', CAST(last_order_date AS DATE),
                              (SELECT CAST(MAX(last_order_date) AS DATE) FROM int_customer_orders))
                    AS INTEGER) AS recency_days,
               order_count AS frequency,
               total_revenue AS monetary
        FROM int_customer_orders
    ) base
) scored
