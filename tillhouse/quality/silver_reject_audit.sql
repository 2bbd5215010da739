SELECT *, row_count / sum(row_count) OVER (PARTITION BY hour_start) AS share
FROM (
    SELECT time_bucket(INTERVAL 1 HOUR, ingestion_timestamp) AS hour_start,
        CASE WHEN total_amount IS NULL THEN 'total_missing'
            WHEN total_amount <= 0 THEN 'total_not_positive'
            WHEN quantity IS NULL THEN 'quantity_missing'
            WHEN quantity <= 0 THEN 'quantity_not_positive'
            WHEN order_date IS NULL THEN 'kept_undated' ELSE 'kept' END AS outcome,
        count(*) AS row_count
    FROM ${dated_history}
    GROUP BY ALL
)
