-- The job estimates unique_customers.
SELECT ['hour_category', 'hour', 'category', 'all'][grouping(hour_start, category) + 1] AS grain,
    hour_start, category, count(*) AS sale_count, count(DISTINCT customer_id) AS unique_customers
FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, ingestion_timestamp) AS hour_start FROM ${history_sales})
GROUP BY CUBE (hour_start, category)
HAVING count(*) > 0
