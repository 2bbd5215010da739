WITH lags AS (
    SELECT kafka_partition, time_bucket(INTERVAL 10 MINUTE, ingestion_timestamp) AS window_start,
        list_sort(list(epoch_us(ingestion_timestamp) - epoch_us(kafka_timestamp))) AS sorted,
        count(*) AS n
    FROM (SELECT DISTINCT * FROM bronze_orders)
    GROUP BY 1, 2
)
SELECT kafka_partition, window_start, n AS message_count, sorted[(n + 1) // 2] AS median_lag_micros,
    sorted[(95 * n + 99) // 100] AS p95_lag_micros, sorted[n] AS max_lag_micros
FROM lags
