WITH placed AS (
    SELECT c.customer_id, o.order_id, o.order_purchase_timestamp AS placed_at, c.customer_zip_code_prefix AS zip,
           c.customer_city, c.customer_state,
           row_number() OVER person AS n,
           row_number() OVER (PARTITION BY c.customer_id, c.customer_zip_code_prefix
                              ORDER BY o.order_purchase_timestamp, o.order_id) AS n_there
    FROM stg_orders o JOIN stg_customers c USING (customer_order_id)
    WINDOW person AS (PARTITION BY c.customer_id ORDER BY o.order_purchase_timestamp, o.order_id)
),
runs AS (
    SELECT customer_id, zip, min(n) AS first_n, max(n) AS last_n,
           min(placed_at) AS valid_from, count(*) AS order_count
    FROM placed GROUP BY customer_id, zip, n - n_there
)
SELECT r.customer_id, CAST(row_number() OVER person AS INTEGER) AS version, r.zip AS customer_zip_code_prefix,
       p.customer_city, p.customer_state, r.valid_from, lead(r.valid_from) OVER person AS valid_to, r.order_count
FROM runs r JOIN placed p ON p.customer_id = r.customer_id AND p.n = r.last_n
WINDOW person AS (PARTITION BY r.customer_id ORDER BY r.first_n)
