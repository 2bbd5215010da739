WITH placed AS (
    SELECT order_id, country, order_date FROM ${dated_history}
    WHERE order_id <> ''
    QUALIFY row_number() OVER (PARTITION BY order_id
        ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
), waits AS (
    SELECT *, try_cast(delivery_date AS DATE) - order_date AS wait
    FROM (SELECT DISTINCT * FROM order_deliveries) AS reports
    JOIN placed USING (order_id)
    WHERE regexp_full_match(delivery_date, '\d{4}-\d\d-\d\d')
)
SELECT shipment_provider, country, count(*) AS report_count, avg(wait) AS mean_days,
    list_sort(list(wait))[(9 * count(*) + 9) // 10]::INTEGER AS p90_days,
    avg(feedback_score) FILTER (feedback_score BETWEEN 1 AND 5) AS mean_feedback
FROM waits
WHERE wait >= 0
GROUP BY shipment_provider, country
