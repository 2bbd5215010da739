-- Without the job's clock.
SELECT *, year(order_date)::INTEGER AS "year", month(order_date)::INTEGER AS "month",
    quarter(order_date)::INTEGER AS "quarter", (dayofweek(order_date) + 1)::INTEGER AS day_of_week,
    quantity * unit_price AS revenue, revenue * discount AS discount_amount,
    revenue - discount_amount AS net_revenue
FROM ${dated_history}
WHERE quantity > 0 AND (total_amount > 0 OR isnan(total_amount))
