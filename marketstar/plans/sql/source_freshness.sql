SELECT table_name, latest_event, age_hours,
       CASE WHEN age_hours IS NULL THEN 'error' WHEN age_hours <= 24 THEN 'pass'
            WHEN age_hours <= 168 THEN 'warn' ELSE 'error' END AS status
FROM (SELECT table_name, latest_event,
             CAST(floor(date_diff('microsecond', latest_event, TIMESTAMP '2018-10-18 00:00:00') / 3600000000.0)
                  AS BIGINT) AS age_hours
      FROM (SELECT 'order_headers' AS table_name, MAX(order_purchase_timestamp) AS latest_event FROM order_headers
            UNION ALL SELECT 'order_items', MAX(shipping_limit_date) FROM order_items
            UNION ALL SELECT 'order_reviews', MAX(review_answer_timestamp) FROM order_reviews) latest) aged
