SELECT 'stg_orders.customer_order_id' AS rule, o.customer_order_id AS key_value, COUNT(*) AS child_rows
FROM stg_orders o
WHERE o.customer_order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_order_id = o.customer_order_id)
GROUP BY o.customer_order_id
UNION ALL
SELECT 'stg_order_items.order_id', i.order_id, COUNT(*)
FROM stg_order_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = i.order_id)
GROUP BY i.order_id
UNION ALL
SELECT 'stg_order_items.product_id', i.product_id, COUNT(*)
FROM stg_order_items i
WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = i.product_id)
GROUP BY i.product_id
UNION ALL
SELECT 'stg_order_items.seller_id', i.seller_id, COUNT(*)
FROM stg_order_items i
WHERE i.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_sellers s WHERE s.seller_id = i.seller_id)
GROUP BY i.seller_id
