WITH changes AS (
    SELECT * FROM bronze_orders
    WHERE order_id <> '' AND order_status IS NOT NULL
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (
        PARTITION BY order_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset)
)
SELECT order_id, (row_number() OVER sent)::INTEGER AS period_no, order_status,
    kafka_timestamp AS valid_from, lead(kafka_timestamp) OVER sent AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW sent AS (PARTITION BY order_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset)
