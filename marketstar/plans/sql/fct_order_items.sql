SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, f.customer_id, f.customer_order_id,
       f.order_status, f.order_purchase_timestamp, f.order_date_key, f.delivery_days,
       f.is_on_time_delivery, f.review_score, f.customer_order_type, p.category_name,
       c.customer_state, i.price, i.freight_value,
       CAST(i.price + i.freight_value AS DECIMAL(13,2)) AS item_total_revenue
FROM stg_order_items i
JOIN fct_orders f ON f.order_id = i.order_id
JOIN stg_customers c ON c.customer_order_id = f.customer_order_id
LEFT JOIN stg_products p ON p.product_id = i.product_id
