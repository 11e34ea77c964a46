WITH waiting AS (
    SELECT c.customer_state, CAST(o.order_purchase_timestamp AS DATE) AS placed,
           CAST(o.order_approved_at AS DATE) AS approved, CAST(o.order_delivered_carrier_date AS DATE) AS carried,
           CAST(o.order_estimated_delivery_date AS DATE) AS due, CAST(o.order_delivered_customer_date AS DATE) AS delivered
    FROM stg_orders o
    JOIN stg_customers c USING (customer_order_id)
    WHERE o.order_status NOT IN ('canceled', 'unavailable')
      AND (o.order_status <> 'delivered' OR o.order_delivered_customer_date IS NOT NULL)
)
SELECT d.date_key AS day, w.customer_state, count(*) AS open_orders,
       count(*) FILTER (NOT coalesce(carried <= date_key, false) AND NOT coalesce(approved <= date_key, false))
           AS awaiting_approval,
       count(*) FILTER (NOT coalesce(carried <= date_key, false) AND approved <= date_key) AS awaiting_handover,
       count(*) FILTER (carried <= date_key) AS in_transit,
       count(*) FILTER (due <= date_key) AS overdue_orders
FROM dim_date d
JOIN waiting w ON w.placed <= d.date_key AND (w.delivered IS NULL OR d.date_key < w.delivered)
WHERE d.date_key <= (SELECT max(placed) FROM waiting)
GROUP BY d.date_key, w.customer_state
