SELECT month_start_date, CAST(category_rank AS INTEGER) AS category_rank, category_name, revenue
FROM (SELECT month_start_date, category_name, revenue,
             ROW_NUMBER() OVER (PARTITION BY month_start_date ORDER BY revenue DESC, category_name) AS category_rank
      FROM (SELECT CAST(date_trunc('month', order_date_key) AS DATE) AS month_start_date, category_name,
                   CAST(SUM(item_total_revenue) AS DECIMAL(23,2)) AS revenue
            FROM fct_order_items WHERE category_name IS NOT NULL GROUP BY 1, 2) monthly) ranked
WHERE category_rank <= 5
