SELECT grouping(category, country, payment_method)::INTEGER AS rolled_up, category, country,
    payment_method, count(order_id) AS total_orders, sum(quantity)::BIGINT AS total_quantity,
    sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value,
    count(DISTINCT customer_id) AS unique_customers
FROM ${history_sales}
GROUP BY CUBE (category, country, payment_method)
HAVING count(*) > 0
