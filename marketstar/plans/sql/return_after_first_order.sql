WITH bought AS (
    SELECT o.customer_id, CAST(o.order_purchase_timestamp AS DATE) AS day, o.is_on_time_delivery,
           row_number() OVER person AS number, lead(CAST(o.order_purchase_timestamp AS DATE)) OVER person AS following
    FROM fct_orders o
    JOIN int_order_revenue r USING (order_id)
    WHERE o.order_status NOT IN ('canceled', 'unavailable')
    WINDOW person AS (PARTITION BY o.customer_id ORDER BY o.order_purchase_timestamp, o.order_id)
),
persons AS (
    SELECT is_on_time_delivery, following IS NOT NULL AS returns,
           CAST(coalesce(following, (SELECT max(day) FROM bought)) - day AS INTEGER) AS days
    FROM bought
    WHERE number = 1
),
steps AS (
    SELECT p.is_on_time_delivery, p.days, count(*) AS returned,
           (SELECT count(*) FROM persons q
            WHERE q.is_on_time_delivery IS NOT DISTINCT FROM p.is_on_time_delivery AND q.days >= p.days) AS persons_at_risk
    FROM persons p
    WHERE p.returns
    GROUP BY p.is_on_time_delivery, p.days
)
SELECT is_on_time_delivery, days, persons_at_risk, returned,
       1 - product(1 - returned / persons_at_risk) OVER (PARTITION BY is_on_time_delivery ORDER BY days) AS return_rate
FROM steps
