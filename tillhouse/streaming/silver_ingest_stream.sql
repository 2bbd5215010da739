-- Without the job's clocks.
WITH kept AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(order_date AS DATE) END AS order_date)
    FROM ${decoded_messages}
    WHERE quantity > 0 AND total_amount > 0
)
SELECT *, year(order_date)::INTEGER AS "year", month(order_date)::INTEGER AS "month",
    quarter(order_date)::INTEGER AS "quarter", (dayofweek(order_date) + 1)::INTEGER AS day_of_week,
    quantity * unit_price AS revenue, revenue * discount AS discount_amount,
    revenue - discount_amount AS net_revenue
FROM kept
