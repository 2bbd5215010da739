WITH counts AS (
    SELECT country, date_trunc('minute', kafka_timestamp) AS window_start, count(*) AS sale_count
    FROM ${message_sales} WHERE country IS NOT NULL GROUP BY ALL
), paced AS (
    SELECT *, sum(sale_count) OVER (PARTITION BY country ORDER BY window_start RANGE BETWEEN
        INTERVAL 10 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)::BIGINT AS prior_count
    FROM counts
)
SELECT *, 10 * sale_count / prior_count AS spike_ratio
FROM paced
WHERE sale_count >= 5 AND prior_count >= 5 AND 10 * sale_count > 3 * prior_count
