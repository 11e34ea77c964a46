SELECT 'stg_customers' AS model_name, 'customer_order_id' AS column_name, customer_order_id AS key_value,
       COUNT(*) AS occurrences
FROM stg_customers WHERE customer_order_id IS NOT NULL GROUP BY customer_order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'stg_orders', 'order_id', order_id, COUNT(*)
FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'stg_order_reviews', 'order_id', order_id, COUNT(*)
FROM stg_order_reviews WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'stg_products', 'product_id', product_id, COUNT(*)
FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'stg_sellers', 'seller_id', seller_id, COUNT(*)
FROM stg_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING COUNT(*) > 1
