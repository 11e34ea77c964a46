SELECT month_start_date, CAST(revenue AS DECIMAL(23,2)) AS revenue,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL
            ELSE (CAST(revenue AS DOUBLE) - CAST(prev AS DOUBLE)) / CAST(prev AS DOUBLE) END AS growth
FROM (SELECT m.month_start_date, COALESCE(s.revenue, 0) AS revenue,
             LAG(COALESCE(s.revenue, 0)) OVER (ORDER BY m.month_start_date) AS prev
      FROM (SELECT DISTINCT month_start_date FROM dim_date WHERE is_core_analysis_period) m
      LEFT JOIN (SELECT CAST(date_trunc('month', order_date_key) AS DATE) AS month_start_date,
                        SUM(item_total_revenue) AS revenue
                 FROM fct_order_items GROUP BY 1) s ON s.month_start_date = m.month_start_date) months
