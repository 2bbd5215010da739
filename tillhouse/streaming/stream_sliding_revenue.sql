WITH sales AS ${message_sales}, spread AS (
    SELECT *, date_trunc('minute', kafka_timestamp) - to_minutes(back) AS window_start
    FROM (SELECT *, unnest(range(5)) AS back FROM sales)
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, country,
    count(*) AS sale_count, sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value
FROM spread
WHERE window_start + INTERVAL 15 MINUTE <= (SELECT max(kafka_timestamp) FROM sales)
GROUP BY window_start, country
