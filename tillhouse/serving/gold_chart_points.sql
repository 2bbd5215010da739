-- The job estimates unique_customers.
SELECT window_start, category, country, payment_method, total_revenue, total_orders, avg_quantity,
    unique_customers
FROM ${gold_latest_rows}
