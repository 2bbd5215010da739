-- Gold on the sender's clock, open windows included. Customers are counted exactly.
WITH kept AS (SELECT * FROM ${decoded_messages} WHERE quantity > 0 AND total_amount > 0)
SELECT date_trunc('minute', kafka_timestamp) AS window_start,
    date_trunc('minute', kafka_timestamp) + INTERVAL 1 MINUTE AS window_end,
    category, country, payment_method, count(order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_quantity, sum(total_amount) AS total_revenue,
    sum(quantity * unit_price - quantity * unit_price * discount) AS total_net_revenue,
    avg(total_amount) AS avg_order_value, count(DISTINCT customer_id) AS unique_customers,
    window_end + INTERVAL 10 MINUTE <= (SELECT max(kafka_timestamp) FROM kept) AS is_closed
FROM kept
GROUP BY 1, 2, 3, 4, 5
