SELECT CAST(SUM(item_total_revenue) AS DECIMAL(23,2)) AS revenue, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(item_total_revenue) AS DOUBLE) / NULLIF(COUNT(DISTINCT order_id), 0) AS avg_order_value
FROM fct_order_items
