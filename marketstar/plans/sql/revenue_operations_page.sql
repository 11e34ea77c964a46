WITH settings AS (
    SELECT TRUE AS all_categories, CAST(NULL AS VARCHAR) AS slicer, i.* FROM fct_order_items i
    UNION ALL
    SELECT FALSE, category_name, i.* FROM fct_order_items i
),
shown AS (
    SELECT *, 'month' AS visual, strftime(date_trunc('month', order_date_key), '%Y-%m-%d') AS item FROM settings
    WHERE order_date_key >= DATE '2017-01-01' AND order_date_key < DATE '2018-09-01'
    UNION ALL SELECT *, 'category', category_name FROM settings
    UNION ALL SELECT *, 'state', customer_state FROM settings
    UNION ALL SELECT *, 'delivery', CASE WHEN is_on_time_delivery THEN 'on time' ELSE 'late' END FROM settings
    WHERE is_on_time_delivery IS NOT NULL
),
per_order AS (
    SELECT all_categories, slicer, visual, item, order_id, sum(item_total_revenue) AS revenue,
           any_value(is_on_time_delivery) AS on_time, any_value(review_score) AS review
    FROM shown GROUP BY ALL
)
SELECT all_categories, slicer AS category_name, visual, item, sum(revenue) AS revenue, count(*) AS orders,
       count(*) FILTER (on_time) / nullif(count(on_time), 0) AS on_time_rate, avg(review) AS avg_review_score
FROM per_order GROUP BY ALL
