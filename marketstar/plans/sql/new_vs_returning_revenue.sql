SELECT month_start_date, customer_order_type, orders, revenue,
       CAST(revenue AS DOUBLE)
           / NULLIF(CAST(SUM(revenue) OVER (PARTITION BY month_start_date) AS DOUBLE), 0) AS revenue_share
FROM (SELECT CAST(date_trunc('month', order_date_key) AS DATE) AS month_start_date, customer_order_type,
             COUNT(*) AS orders, CAST(COALESCE(SUM(order_total_revenue), 0) AS DECIMAL(33,2)) AS revenue
      FROM fct_orders GROUP BY 1, 2) grouped
