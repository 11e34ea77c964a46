SELECT CAST(ROUND(SUM(item_total_revenue), 2) AS DECIMAL(24,2)) AS total_revenue FROM fct_order_items
