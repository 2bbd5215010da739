WITH present AS (
    SELECT kafka_partition, kafka_offset FROM bronze_orders
    UNION
    SELECT kafka_partition, kafka_offset FROM order_messages
)
SELECT kafka_partition,
    lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) + 1 AS first_missing,
    kafka_offset - 1 AS last_missing, kafka_offset - first_missing AS missing_count
FROM present
QUALIFY missing_count > 0
