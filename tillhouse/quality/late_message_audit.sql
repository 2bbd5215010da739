SELECT kafka_partition, kafka_offset, kafka_timestamp,
    date_trunc('minute', kafka_timestamp) + INTERVAL 1 MINUTE AS window_end,
    max(kafka_timestamp) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
    epoch_us(newest_before) - epoch_us(kafka_timestamp) AS behind_micros
FROM order_messages
QUALIFY window_end + INTERVAL 10 MINUTE <= newest_before
