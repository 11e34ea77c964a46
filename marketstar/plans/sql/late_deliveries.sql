SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_estimated_delivery_date,
       order_delivered_customer_date,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS days_late,
       review_score
FROM fct_orders
WHERE is_on_time_delivery = FALSE
