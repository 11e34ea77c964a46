WITH placed AS (
    SELECT i.order_id, i.price + i.freight_value AS amount,
           CASE WHEN o.order_id IS NULL THEN 1 WHEN c.customer_order_id IS NULL THEN 2
                WHEN o.order_status = 'canceled' THEN 3 WHEN o.order_status = 'unavailable' THEN 4 ELSE 5 END AS step
    FROM stg_order_items i
    LEFT JOIN stg_orders o USING (order_id)
    LEFT JOIN stg_customers c USING (customer_order_id)
)
SELECT s.step, s.group_name, count(p.order_id) AS lines, count(DISTINCT p.order_id) AS orders,
       coalesce(sum(p.amount), 0) AS revenue,
       (SELECT coalesce(sum(amount), 0) FROM placed later WHERE later.step >= s.step) AS remaining_revenue
FROM (VALUES (1, 'no order'), (2, 'no customer'), (3, 'canceled'), (4, 'unavailable'), (5, 'valid')) s(step, group_name)
LEFT JOIN placed p USING (step)
GROUP BY s.step, s.group_name
