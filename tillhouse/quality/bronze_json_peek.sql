SELECT (row_number() OVER (ORDER BY kafka_offset, kafka_partition))::INTEGER AS peek_no, *
FROM bronze_orders
QUALIFY peek_no <= 5
