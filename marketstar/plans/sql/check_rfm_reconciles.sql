SELECT expected_count, actual_count
FROM (SELECT (SELECT COUNT(*) FROM int_customer_orders) AS expected_count,
             (SELECT COUNT(*) FROM fct_customer_rfm) AS actual_count) counts
WHERE expected_count <> actual_count
