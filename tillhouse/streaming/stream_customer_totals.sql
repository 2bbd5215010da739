SELECT customer_id, count(*) OVER buyer AS sale_count,
    sum(total_amount) OVER buyer AS total_revenue, min(kafka_timestamp) OVER buyer AS first_seen,
    kafka_timestamp AS last_seen, order_id AS last_order_id, order_status AS last_status
FROM ${message_sales}
WHERE customer_id <> ''
WINDOW buyer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
