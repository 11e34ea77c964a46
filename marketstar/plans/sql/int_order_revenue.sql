SELECT order_id,
       CAST(SUM(price) AS DECIMAL(22,2)) AS merchandise_revenue,
       CAST(SUM(freight_value) AS DECIMAL(22,2)) AS freight_revenue,
       CAST(SUM(price) + SUM(freight_value) AS DECIMAL(23,2)) AS order_total_revenue,
       COUNT(*) AS item_count
FROM stg_order_items
GROUP BY order_id
