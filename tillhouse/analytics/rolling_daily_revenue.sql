WITH daily AS (
    SELECT country, order_date, sum(total_amount) AS revenue
    FROM ${history_sales} WHERE order_date IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT country,
        unnest(generate_series(DATE '2019-01-01', DATE '2021-12-31', INTERVAL 1 DAY))::DATE AS sale_day
    FROM (SELECT DISTINCT country FROM daily)
)
SELECT calendar.country, sale_day,
    coalesce(sum(revenue) FILTER (order_date = sale_day), 0) AS day_revenue,
    coalesce(sum(revenue) FILTER (sale_day - order_date < 7), 0) AS revenue_7d,
    coalesce(sum(revenue) FILTER (sale_day - order_date < 28), 0) AS revenue_28d,
    coalesce(sum(revenue) FILTER (year(order_date) = year(sale_day)), 0) AS revenue_ytd
FROM calendar
LEFT JOIN daily ON daily.country IS NOT DISTINCT FROM calendar.country AND order_date <= sale_day
GROUP BY 1, 2
