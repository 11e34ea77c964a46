SELECT a.cohort_month, a.month_offset, s.cohort_size, a.active_persons,
       CAST(a.active_persons AS DOUBLE) / s.cohort_size AS retention_rate
FROM (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, p.bought) AS INTEGER) AS month_offset,
             COUNT(DISTINCT p.customer_id) AS active_persons
      FROM (SELECT c.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS bought
            FROM stg_orders o
            JOIN stg_customers c ON c.customer_order_id = o.customer_order_id
            JOIN int_order_revenue r ON r.order_id = o.order_id
            WHERE o.order_status NOT IN ('canceled', 'unavailable')) p
      JOIN (SELECT c.customer_id, MIN(CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE)) AS cohort_month
            FROM stg_orders o
            JOIN stg_customers c ON c.customer_order_id = o.customer_order_id
            JOIN int_order_revenue r ON r.order_id = o.order_id
            WHERE o.order_status NOT IN ('canceled', 'unavailable')
            GROUP BY c.customer_id) f ON f.customer_id = p.customer_id
      GROUP BY 1, 2) a
JOIN (SELECT cohort_month, COUNT(*) AS cohort_size
      FROM (SELECT c.customer_id, MIN(CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE)) AS cohort_month
            FROM stg_orders o
            JOIN stg_customers c ON c.customer_order_id = o.customer_order_id
            JOIN int_order_revenue r ON r.order_id = o.order_id
            WHERE o.order_status NOT IN ('canceled', 'unavailable')
            GROUP BY c.customer_id) firsts
      GROUP BY cohort_month) s ON s.cohort_month = a.cohort_month
