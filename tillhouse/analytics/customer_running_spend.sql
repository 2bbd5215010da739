SELECT kafka_partition, kafka_offset, customer_id, order_date,
    row_number() OVER so_far AS purchase_no,
    (order_date - lag(order_date) OVER so_far)::INTEGER AS days_since_previous,
    sum(total_amount) OVER so_far AS running_spend
FROM (SELECT DISTINCT * FROM ${history_sales})
WHERE customer_id <> '' AND order_date IS NOT NULL
WINDOW so_far AS (
    PARTITION BY customer_id ORDER BY order_date, kafka_timestamp, kafka_partition, kafka_offset)
