SELECT category, country, payment_method, count(order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_quantity, sum(total_amount) AS total_revenue,
    sum(quantity * unit_price * (1 - discount)) AS total_net_revenue
FROM ${csv_to_topic_publish}
WHERE quantity BETWEEN 1 AND 2147483647 AND total_amount > 0
GROUP BY ALL
