WITH customers AS (
    SELECT customer_id, (DATE '2022-01-01' - max(order_date))::INTEGER AS recency_days,
        count(*) AS sale_count, sum(round(total_amount * 100)::BIGINT)::BIGINT AS spend_cents
    FROM ${history_sales} WHERE customer_id <> '' AND order_date < DATE '2022-01-01'
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY sale_count) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM customers
