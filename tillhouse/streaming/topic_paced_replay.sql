SELECT kafka_partition, count(*) AS message_count, min(kafka_offset) AS first_offset,
    max(kafka_offset) AS last_offset,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM order_messages
GROUP BY kafka_partition
