WITH RECURSIVE monthly AS (
    SELECT product_id, date_diff('month', DATE '2019-01-01', order_date) AS step,
        sum(quantity) AS sold
    FROM ${history_sales}
    WHERE product_id IS NOT NULL AND year(order_date) BETWEEN 2019 AND 2021
    GROUP BY 1, 2
), smoothed (product_id, units, step, height, trend) AS (
    SELECT product_id, sum(sold)::BIGINT, 0, sum(if(step = 0, sold, 0))::DOUBLE, 0::DOUBLE
    FROM monthly GROUP BY product_id
    UNION ALL
    SELECT smoothed.product_id, units, smoothed.step + 1,
        0.5 * coalesce(sold, 0)::DOUBLE + 0.5 * (height + trend) AS new_height,
        0.25 * (new_height - height) + 0.75 * trend
    FROM smoothed
    LEFT JOIN monthly ON monthly.product_id = smoothed.product_id AND monthly.step = smoothed.step + 1
    WHERE smoothed.step < 35
)
SELECT product_id, units, height AS final_level, trend AS final_trend,
    greatest(height + trend, 0) AS next_units
FROM smoothed
WHERE step = 35
