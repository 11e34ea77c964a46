SELECT model_name, column_name, null_rows, null_rows = 0 AS passed
FROM (
    SELECT 'stg_customers' AS model_name, 'customer_order_id' AS column_name,
           COUNT(*) FILTER (WHERE customer_order_id IS NULL) AS null_rows FROM stg_customers
    UNION ALL SELECT 'stg_customers', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM stg_customers
    UNION ALL SELECT 'stg_customers', 'customer_state', COUNT(*) FILTER (WHERE customer_state IS NULL) FROM stg_customers
    UNION ALL SELECT 'stg_orders', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'customer_order_id', COUNT(*) FILTER (WHERE customer_order_id IS NULL) FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'order_status', COUNT(*) FILTER (WHERE order_status IS NULL) FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'order_purchase_timestamp',
                     COUNT(*) FILTER (WHERE order_purchase_timestamp IS NULL) FROM stg_orders
    UNION ALL SELECT 'stg_order_items', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'order_item_id', COUNT(*) FILTER (WHERE order_item_id IS NULL) FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'seller_id', COUNT(*) FILTER (WHERE seller_id IS NULL) FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'price', COUNT(*) FILTER (WHERE price IS NULL) FROM stg_order_items
    UNION ALL SELECT 'stg_order_items', 'freight_value', COUNT(*) FILTER (WHERE freight_value IS NULL) FROM stg_order_items
    UNION ALL SELECT 'stg_order_payments', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM stg_order_payments
    UNION ALL SELECT 'stg_order_payments', 'payment_type', COUNT(*) FILTER (WHERE payment_type IS NULL) FROM stg_order_payments
    UNION ALL SELECT 'stg_order_payments', 'payment_value', COUNT(*) FILTER (WHERE payment_value IS NULL) FROM stg_order_payments
    UNION ALL SELECT 'stg_order_reviews', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM stg_order_reviews
    UNION ALL SELECT 'stg_order_reviews', 'review_score', COUNT(*) FILTER (WHERE review_score IS NULL) FROM stg_order_reviews
    UNION ALL SELECT 'stg_order_reviews', 'review_count', COUNT(*) FILTER (WHERE review_count IS NULL) FROM stg_order_reviews
    UNION ALL SELECT 'stg_products', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM stg_products
    UNION ALL SELECT 'stg_products', 'category_name', COUNT(*) FILTER (WHERE category_name IS NULL) FROM stg_products
    UNION ALL SELECT 'stg_sellers', 'seller_id', COUNT(*) FILTER (WHERE seller_id IS NULL) FROM stg_sellers
    UNION ALL SELECT 'stg_sellers', 'seller_state', COUNT(*) FILTER (WHERE seller_state IS NULL) FROM stg_sellers
) counts
