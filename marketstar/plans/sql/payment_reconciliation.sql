SELECT order_id, items_total, payments_total,
       CAST(payments_total - items_total AS DECIMAL(24,2)) AS difference
FROM (SELECT COALESCE(i.order_id, p.order_id) AS order_id, i.items_total, p.payments_total
      FROM (SELECT order_id, CAST(SUM(price + freight_value) AS DECIMAL(23,2)) AS items_total
            FROM stg_order_items GROUP BY order_id) i
      FULL OUTER JOIN (SELECT order_id, CAST(SUM(payment_value) AS DECIMAL(22,2)) AS payments_total
                       FROM stg_order_payments GROUP BY order_id) p ON p.order_id = i.order_id) both_sides
WHERE (items_total IS NULL) <> (payments_total IS NULL) OR ABS(payments_total - items_total) > 0.05
