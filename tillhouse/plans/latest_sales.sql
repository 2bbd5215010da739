-- Each order once, by the last of its rows that is a sale.
SELECT * FROM ${history_sales}
WHERE order_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
