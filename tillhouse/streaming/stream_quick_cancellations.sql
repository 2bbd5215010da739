WITH reports AS ${decoded_messages}
SELECT DISTINCT order_id, pending.kafka_timestamp AS pending_at,
    cancelled.kafka_timestamp AS cancelled_at,
    epoch_us(cancelled.kafka_timestamp) - epoch_us(pending.kafka_timestamp) AS wait_micros
FROM reports AS pending
JOIN reports AS cancelled USING (order_id)
WHERE lower(pending.order_status) = 'pending' AND lower(cancelled.order_status) = 'cancelled'
    AND order_id <> '' AND wait_micros BETWEEN 0 AND 1800000000
