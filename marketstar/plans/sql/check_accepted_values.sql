SELECT 'stg_orders' AS model_name, 'order_status' AS column_name, order_status AS bad_value, COUNT(*) AS rows
FROM stg_orders
WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing',
                           'created', 'approved')
GROUP BY order_status
UNION ALL
SELECT 'stg_order_payments', 'payment_type', payment_type, COUNT(*)
FROM stg_order_payments
WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
GROUP BY payment_type
