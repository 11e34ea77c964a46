SELECT payment_type, COUNT(*) AS payments, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(payment_value) AS DECIMAL(22,2)) AS total_value,
       AVG(payment_installments) AS avg_installments,
       CAST(SUM(payment_value) AS DOUBLE) / NULLIF(CAST(SUM(SUM(payment_value)) OVER () AS DOUBLE), 0) AS value_share
FROM stg_order_payments
GROUP BY payment_type
