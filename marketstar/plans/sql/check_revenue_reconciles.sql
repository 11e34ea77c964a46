SELECT order_grain_total, item_grain_total
FROM (SELECT (SELECT CAST(ROUND(SUM(order_total_revenue), 2) AS DECIMAL(34,2)) FROM fct_orders) AS order_grain_total,
             (SELECT CAST(ROUND(SUM(item_total_revenue), 2) AS DECIMAL(24,2)) FROM fct_order_items) AS item_grain_total
     ) totals
WHERE ABS(order_grain_total - item_grain_total) > 0.05
