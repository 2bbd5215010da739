WITH checked AS (
    SELECT order_id,
        (SELECT count(*) FROM bronze_orders AS lake WHERE lake.order_id = sent.order_id) AS stored,
        EXISTS (
            SELECT 1 FROM bronze_orders AS lake
            WHERE lake.order_id = sent.order_id AND lake.quantity = sent.quantity
                AND abs(lake.total_amount - sent.total_amount) < 0.005) AS has_match
    FROM ${csv_to_topic_publish} AS sent
    WHERE order_id <> ''
)
SELECT order_id, count(*) AS export_count, stored AS bronze_count,
    CASE WHEN stored = 0 THEN 'missing' WHEN bool_and(has_match) THEN 'matched'
        ELSE 'different' END AS verdict
FROM checked
GROUP BY order_id, stored
