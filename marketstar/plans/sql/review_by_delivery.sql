SELECT is_on_time_delivery, COUNT(*) AS orders, COUNT(review_score) AS reviewed_orders,
       AVG(review_score) AS avg_review_score
FROM (SELECT DISTINCT order_id, is_on_time_delivery, review_score
      FROM fct_order_items WHERE is_on_time_delivery IS NOT NULL) orders
GROUP BY is_on_time_delivery
