SELECT CAST(date_trunc('month', order_date_key) AS DATE) AS month_start_date, category_name,
       CAST(SUM(item_total_revenue) AS DECIMAL(23,2)) AS revenue, COUNT(DISTINCT order_id) AS orders,
       COUNT(*) AS lines
FROM fct_order_items
GROUP BY 1, 2
