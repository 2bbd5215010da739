WITH monthly AS (
    SELECT category, date_trunc('month', order_date) AS first_day, count(*) AS sale_count,
        sum(total_amount) AS total_revenue
    FROM ${history_sales} WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT this.category, year(this.first_day)::INTEGER AS "year",
    month(this.first_day)::INTEGER AS "month", this.sale_count, this.total_revenue,
    this.total_revenue / month_ago.total_revenue AS month_ratio,
    this.total_revenue / year_ago.total_revenue AS year_ratio
FROM monthly AS this
LEFT JOIN monthly AS month_ago ON month_ago.category IS NOT DISTINCT FROM this.category
    AND month_ago.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN monthly AS year_ago ON year_ago.category IS NOT DISTINCT FROM this.category
    AND year_ago.first_day = this.first_day - INTERVAL 12 MONTH
