-- The job estimates the three counts of active customers.
WITH bought AS (SELECT * FROM ${history_sales} WHERE order_date IS NOT NULL AND customer_id <> '')
SELECT today.order_date, sale_count,
    count(DISTINCT customer_id) FILTER (today.order_date = bought.order_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (today.order_date - bought.order_date < 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d
FROM (SELECT order_date, count(*) AS sale_count FROM bought GROUP BY order_date) AS today
JOIN bought ON bought.order_date BETWEEN today.order_date - 29 AND today.order_date
GROUP BY 1, 2
