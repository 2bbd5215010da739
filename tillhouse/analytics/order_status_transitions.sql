WITH changes AS (
    SELECT * REPLACE (lower(order_status) AS order_status) FROM bronze_orders
    WHERE order_id <> '' AND order_status IS NOT NULL
    QUALIFY lower(order_status) IS DISTINCT FROM lag(lower(order_status)) OVER (
        PARTITION BY order_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset)
), steps AS (
    SELECT order_status, lead(order_status) OVER sent AS next_status,
        epoch_us(lead(kafka_timestamp) OVER sent) - epoch_us(kafka_timestamp) AS wait
    FROM changes
    WINDOW sent AS (PARTITION BY order_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset)
)
SELECT order_status, next_status, count(*) AS change_count, avg(wait) AS mean_wait_micros,
    count(*) / sum(count(*)) OVER (PARTITION BY order_status) AS share
FROM steps
WHERE next_status IS NOT NULL
GROUP BY order_status, next_status
