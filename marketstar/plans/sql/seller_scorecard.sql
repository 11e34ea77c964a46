SELECT l.seller_id, s.seller_state, l.revenue, l.lines, l.orders, o.on_time_rate, o.avg_review_score
FROM (SELECT seller_id, CAST(SUM(item_total_revenue) AS DECIMAL(23,2)) AS revenue, COUNT(*) AS lines,
             COUNT(DISTINCT order_id) AS orders
      FROM fct_order_items GROUP BY seller_id) l
JOIN (SELECT seller_id,
             CASE WHEN COUNT(is_on_time_delivery) = 0 THEN NULL
                  ELSE CAST(COUNT(*) FILTER (WHERE is_on_time_delivery) AS DOUBLE) / COUNT(is_on_time_delivery)
             END AS on_time_rate,
             AVG(review_score) AS avg_review_score
      FROM (SELECT DISTINCT seller_id, order_id, is_on_time_delivery, review_score FROM fct_order_items) per_order
      GROUP BY seller_id) o ON o.seller_id = l.seller_id
LEFT JOIN stg_sellers s ON s.seller_id = l.seller_id
