WITH gaps AS (
    SELECT *, kafka_timestamp > INTERVAL 5 MINUTE + lag(kafka_timestamp) OVER (
        PARTITION BY kafka_partition ORDER BY kafka_timestamp) AS after_silence
    FROM order_messages
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (
        PARTITION BY kafka_partition ORDER BY kafka_timestamp) AS session_no
    FROM gaps
)
SELECT kafka_partition, min(kafka_timestamp) AS first_sent, max(kafka_timestamp) AS last_sent,
    count(*) AS message_count, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM numbered
GROUP BY kafka_partition, session_no
