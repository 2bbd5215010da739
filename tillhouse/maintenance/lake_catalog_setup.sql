WITH stored AS (
    SELECT 'bronze_sales' AS object_name, country, quantity FROM bronze_orders
    UNION ALL
    SELECT 'silver_sales', country, quantity FROM ${silver_rebuild}
    UNION ALL
    SELECT unnest(['gold_sales', 'gold_sales_view']), country, total_quantity FROM ${gold_rebuild}
)
SELECT object_name, country, count(*) AS row_count, sum(quantity)::BIGINT AS units
FROM stored
GROUP BY ALL
