SELECT category_name, CAST(SUM(item_total_revenue) AS DECIMAL(23,2)) AS revenue,
       COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(item_total_revenue) AS DOUBLE)
           / NULLIF(CAST(SUM(SUM(item_total_revenue)) OVER () AS DOUBLE), 0) AS revenue_share
FROM fct_order_items
GROUP BY category_name
