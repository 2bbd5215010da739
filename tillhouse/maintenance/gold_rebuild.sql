-- The job estimates unique_customers.
SELECT date_trunc('minute', ingestion_timestamp) AS window_start,
    date_trunc('minute', ingestion_timestamp) + INTERVAL 1 MINUTE AS window_end,
    category, country, payment_method, count(order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_quantity, sum(total_amount) AS total_revenue,
    sum(net_revenue) AS total_net_revenue, avg(total_amount) AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers
FROM ${silver_rebuild}
GROUP BY ALL
