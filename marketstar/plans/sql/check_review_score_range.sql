SELECT order_id, review_score FROM stg_order_reviews WHERE review_score < 1 OR review_score > 5
