SELECT order_id, CAST(AVG(review_score) AS DOUBLE) AS review_score, COUNT(*) AS review_count
FROM order_reviews
GROUP BY order_id
