WITH bronze AS ${decoded_messages}
SELECT 'bronze' AS layer, category, count(*) AS row_count, count(order_id) AS order_count,
    sum(quantity)::BIGINT AS units
FROM bronze GROUP BY category
UNION ALL
SELECT 'silver', category, count(*), count(order_id), sum(quantity)::BIGINT
FROM bronze WHERE quantity > 0 AND total_amount > 0 GROUP BY category
UNION ALL
SELECT 'gold', category, count(*), sum(total_orders)::BIGINT, sum(total_quantity)::BIGINT
FROM ${gold_kpi_stream} GROUP BY category
