SELECT COUNT(is_on_time_delivery) AS delivered_orders,
       COUNT(*) FILTER (WHERE is_on_time_delivery) AS on_time_orders,
       CASE WHEN COUNT(is_on_time_delivery) = 0 THEN NULL
            ELSE CAST(COUNT(*) FILTER (WHERE is_on_time_delivery) AS DOUBLE) / COUNT(is_on_time_delivery) END
           AS on_time_rate
FROM (SELECT DISTINCT order_id, is_on_time_delivery FROM fct_order_items) orders
