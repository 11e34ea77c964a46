SELECT order_id, customer_id, customer_order_id, order_status, order_purchase_timestamp,
       order_delivered_customer_date, order_estimated_delivery_date, delivery_days,
       delivery_vs_estimate_days, is_on_time_delivery, order_total_revenue, merchandise_revenue,
       freight_revenue, item_count, review_score, customer_order_sequence,
       CASE WHEN customer_order_sequence = 1 THEN 'New' ELSE 'Returning' END AS customer_order_type,
       order_date_key
FROM (
    SELECT o.order_id, c.customer_id, o.customer_order_id, o.order_status, o.order_purchase_timestamp,
           o.order_delivered_customer_date, o.order_estimated_delivery_date,
           CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                          CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
           CAST(date_diff('day', CAST(o.order_delivered_customer_date AS DATE),
                          CAST(o.order_estimated_delivery_date AS DATE)) AS INTEGER) AS delivery_vs_estimate_days,
           CASE WHEN o.order_delivered_customer_date IS NULL THEN NULL
                WHEN o.order_delivered_customer_date <= o.order_estimated_delivery_date THEN TRUE
                ELSE FALSE END AS is_on_time_delivery,
           r.order_total_revenue, r.merchandise_revenue, r.freight_revenue, r.item_count,
           v.review_score,
           CAST(ROW_NUMBER() OVER (PARTITION BY c.customer_id
                                   ORDER BY o.order_purchase_timestamp, o.order_id) AS INTEGER)
               AS customer_order_sequence,
           CAST(o.order_purchase_timestamp AS DATE) AS order_date_key
    FROM stg_orders o
    JOIN stg_customers c ON c.customer_order_id = o.customer_order_id
    LEFT JOIN int_order_revenue r ON r.order_id = o.order_id
    LEFT JOIN stg_order_reviews v ON v.order_id = o.order_id
) numbered
