SELECT * EXCLUDE (kafka_timestamp, topic, kafka_partition, kafka_offset, ingestion_timestamp,
    discount_amount, net_revenue)
FROM ${silver_rebuild}
WHERE "year" = 2020 AND "month" = 1
ORDER BY kafka_timestamp, kafka_partition, kafka_offset
LIMIT 1000
