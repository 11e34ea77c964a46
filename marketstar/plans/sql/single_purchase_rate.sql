SELECT once AS one_time_customers, everyone AS customer_count,
       CASE WHEN everyone = 0 THEN NULL ELSE CAST(once AS DOUBLE) / everyone END AS single_purchase_rate
FROM (SELECT (SELECT COUNT(*) FROM fct_customer_rfm WHERE frequency = 1) AS once,
             (SELECT COUNT(*) FROM dim_customers) AS everyone) counts
