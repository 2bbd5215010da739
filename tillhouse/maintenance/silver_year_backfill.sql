WITH marked AS (
    SELECT *, "year" IS DISTINCT FROM 2020
        OR row_number() OVER (PARTITION BY kafka_partition, kafka_offset) = 1 AS stays
    FROM ${silver_rebuild}
)
SELECT "year", "month", count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
    (sum(quantity) FILTER (stays))::BIGINT AS units_after
FROM marked
GROUP BY ALL
