SELECT CAST(h.order_purchase_timestamp AS DATE) AS purchase_date,
       CAST(SUM(i.price + i.freight_value) AS DECIMAL(23,2)) AS revenue, COUNT(*) AS line_count
FROM order_items i
JOIN order_headers h ON h.order_id = i.order_id
GROUP BY 1
