WITH bought AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM ${history_sales} WHERE customer_id <> '' AND order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention, sum(total_amount) AS total_revenue
FROM bought
JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
