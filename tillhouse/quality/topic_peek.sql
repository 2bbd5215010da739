SELECT (row_number() OVER (ORDER BY kafka_offset, kafka_partition))::INTEGER AS peek_no,
    kafka_timestamp, topic, kafka_partition, kafka_offset, try(decode(payload)) AS payload_text
FROM order_messages
QUALIFY peek_no <= 10
