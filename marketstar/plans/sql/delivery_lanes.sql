WITH centres AS (
    SELECT zip, avg(lat) AS lat, avg(lng) AS lng
    FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
          FROM geolocation)
    GROUP BY zip
),
shipped AS (
    SELECT s.seller_state, c.customer_state, i.freight_value, f.delivery_days, f.is_on_time_delivery = FALSE AS late,
           o.order_delivered_carrier_date > i.shipping_limit_date AS late_handover,
           2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
                                + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2)) AS km
    FROM stg_order_items i
    JOIN fct_orders f USING (order_id)
    JOIN stg_orders o USING (order_id)
    JOIN stg_customers c ON c.customer_order_id = o.customer_order_id
    LEFT JOIN stg_sellers s USING (seller_id)
    LEFT JOIN centres a ON a.zip = s.seller_zip_code_prefix
    LEFT JOIN centres b ON b.zip = c.customer_zip_code_prefix
)
SELECT seller_state, customer_state, count(*) AS lines, avg(km) AS avg_distance_km,
       avg(freight_value) AS avg_freight, avg(delivery_days) AS avg_delivery_days,
       count(*) FILTER (late) AS late_lines, count(*) FILTER (late AND late_handover) AS late_handover_lines
FROM shipped GROUP BY seller_state, customer_state
