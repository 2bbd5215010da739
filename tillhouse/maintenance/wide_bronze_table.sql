WITH best AS (
    SELECT * EXCLUDE (customer_id) FROM order_deliveries
    WHERE order_id <> ''
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
        (regexp_full_match(delivery_date, '\d{4}-\d\d-\d\d') AND delivery_date >= '0001'
            AND try_cast(delivery_date AS DATE) IS NOT NULL) DESC,
        delivery_date DESC NULLS LAST, shipment_provider DESC NULLS LAST,
        feedback_score DESC NULLS LAST, customer_email DESC NULLS LAST,
        phone_number DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (topic, kafka_timestamp, ingestion_timestamp)
FROM (SELECT DISTINCT * FROM bronze_orders) AS messages
LEFT JOIN best USING (order_id)
