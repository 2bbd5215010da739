-- The job estimates unique_customers.
SELECT *, total_quantity / nullif(total_orders, 0) AS avg_quantity
FROM ${gold_rebuild}
ORDER BY window_start DESC, category NULLS LAST, country NULLS LAST, payment_method NULLS LAST
LIMIT 1000
