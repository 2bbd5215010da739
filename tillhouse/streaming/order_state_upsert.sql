WITH versions AS (
    SELECT *, true AS from_history FROM bronze_orders
    UNION ALL BY NAME
    SELECT *, false AS from_history FROM ${decoded_messages}
)
SELECT order_id, customer_id, order_status, quantity, total_amount, kafka_timestamp,
    CASE WHEN from_history THEN 'unchanged'
        WHEN bool_or(from_history) OVER (PARTITION BY order_id) THEN 'updated'
        ELSE 'inserted' END AS change_kind
FROM versions
WHERE order_id <> '' AND quantity > 0 AND (total_amount > 0 OR isnan(total_amount))
QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC, from_history DESC) = 1
