-- The job estimates unique_customers.
SELECT count(*) AS gold_rows, sum(total_orders)::BIGINT AS total_orders,
    coalesce(sum(total_revenue) FILTER (NOT isnan(total_revenue)), 0) AS total_revenue,
    avg(avg_order_value) FILTER (NOT isnan(avg_order_value)) AS avg_order_value,
    sum(unique_customers)::BIGINT AS unique_customers
FROM ${gold_latest_rows}
HAVING count(*) > 0
