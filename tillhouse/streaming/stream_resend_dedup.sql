SELECT raw.kafka_timestamp, order_id, order_status, quantity, total_amount
FROM order_messages AS raw
JOIN ${decoded_messages} AS decoded USING (kafka_partition, kafka_offset)
QUALIFY row_number() OVER (PARTITION BY raw.kafka_timestamp, payload) = 1
