SELECT seller_id, count(*) AS order_count, count(DISTINCT nullif(customer_id, '')) AS customer_count,
    count(*) FILTER (lower(order_status) = 'cancelled') / count(*) AS cancel_rate,
    count(*) FILTER (lower(order_status) = 'returned') / count(*) AS return_rate,
    sum(if(lower(order_status) IN ('cancelled', 'returned'), 0, total_amount)) AS kept_revenue
FROM ${latest_sales}
WHERE seller_id IS NOT NULL
GROUP BY seller_id
