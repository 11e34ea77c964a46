SELECT order_id, customer_id AS customer_order_id, order_status,
       CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
       CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
       CAST(order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_carrier_date,
       CAST(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
       CAST(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date
FROM order_headers
