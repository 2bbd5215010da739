SELECT count(*) AS total_orders, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(total_amount), 0) AS total_revenue, avg(total_amount) AS avg_order_value,
    count(DISTINCT nullif(customer_id, '')) AS unique_customers
FROM ${latest_sales}
