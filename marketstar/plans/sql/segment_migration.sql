WITH month_ends AS (
    SELECT CAST(range AS DATE) AS month_start_date
    FROM range(DATE '2016-12-01', DATE '2018-09-01', INTERVAL 1 MONTH)
),
known AS (
    SELECT m.month_start_date, c.customer_id, count(*) AS frequency, sum(r.order_total_revenue) AS monetary,
           max(CAST(o.order_purchase_timestamp AS DATE)) AS last_day
    FROM month_ends m
    JOIN stg_orders o ON o.order_purchase_timestamp < m.month_start_date + INTERVAL 1 MONTH
                     AND o.order_status NOT IN ('canceled', 'unavailable')
    JOIN stg_customers c USING (customer_order_id)
    JOIN int_order_revenue r USING (order_id)
    GROUP BY m.month_start_date, c.customer_id
),
scored AS (
    SELECT *, ntile(4) OVER (PARTITION BY month_start_date ORDER BY last_day, customer_id) AS r,
           least(frequency, 4) AS f,
           ntile(4) OVER (PARTITION BY month_start_date ORDER BY monetary, customer_id) AS m
    FROM known
),
segments AS (
    SELECT month_start_date, customer_id, monetary,
           CASE WHEN r > 2 AND f > 1 THEN CASE WHEN m > 2 THEN 'Champions' ELSE 'Needs Attention' END
                WHEN r > 2 THEN CASE WHEN m > 2 THEN 'High-Value New' ELSE 'New / Promising' END
                WHEN m > 2 THEN CASE WHEN f > 1 THEN 'At Risk (High Value)' ELSE 'At Risk' END
                ELSE 'Lost / Low Value' END AS segment
    FROM scored
)
SELECT a.month_start_date, b.segment AS from_segment, a.segment AS to_segment, count(*) AS persons,
       sum(a.monetary) AS monetary
FROM segments a
LEFT JOIN segments b ON b.customer_id = a.customer_id AND b.month_start_date = a.month_start_date - INTERVAL 1 MONTH
WHERE a.month_start_date >= DATE '2017-01-01'
GROUP BY a.month_start_date, b.segment, a.segment
