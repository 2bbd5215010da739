WITH sales AS (
    SELECT order_date, category, quantity, total_amount, false AS merged FROM ${history_sales}
    UNION ALL
    SELECT order_date, category, quantity, total_amount, true FROM ${silver_ingest_stream}
    WHERE isfinite(total_amount)
)
SELECT order_date, category, count(*) AS sale_count, count(*) FILTER (merged) AS merged_count,
    sum(quantity)::BIGINT AS total_quantity, sum(total_amount) AS total_revenue,
    avg(total_amount) AS avg_order_value
FROM sales
GROUP BY order_date, category
