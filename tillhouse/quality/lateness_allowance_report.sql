WITH arrivals AS (
    SELECT date_trunc('minute', kafka_timestamp) + INTERVAL 1 MINUTE AS window_end,
        max(kafka_timestamp) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM order_messages
)
SELECT allowance_minutes,
    count(*) FILTER (window_end + to_minutes(allowance_minutes) <= newest_before) AS late_count,
    count(window_end) AS message_count, late_count / nullif(message_count, 0) AS late_share
FROM (SELECT unnest([0, 1, 2, 5, 10, 20, 30, 60, 120, 240]) AS allowance_minutes)
LEFT JOIN arrivals ON true
GROUP BY allowance_minutes
