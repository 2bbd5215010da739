SELECT window_start, count(*) AS gold_rows, sum(total_orders)::BIGINT AS total_orders,
    sum(total_quantity)::BIGINT AS total_quantity,
    sum(if(isnan(total_revenue), 0, total_revenue)) AS total_revenue,
    sum(total_quantity) / nullif(sum(total_orders), 0) AS avg_quantity
FROM ${gold_rebuild}
GROUP BY window_start
