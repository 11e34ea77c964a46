SELECT 'stg_order_items' AS model_name, order_id, CAST(order_item_id AS INTEGER) AS sequence_number,
       COUNT(*) AS occurrences
FROM stg_order_items GROUP BY order_id, order_item_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'stg_order_payments', order_id, CAST(payment_sequential AS INTEGER), COUNT(*)
FROM stg_order_payments GROUP BY order_id, payment_sequential HAVING COUNT(*) > 1
UNION ALL
SELECT 'fct_order_items', order_id, CAST(order_item_id AS INTEGER), COUNT(*)
FROM fct_order_items GROUP BY order_id, order_item_id HAVING COUNT(*) > 1
