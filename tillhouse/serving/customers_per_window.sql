-- The job estimates unique_customers.
SELECT window_start, count(*) AS gold_rows, sum(unique_customers)::BIGINT AS unique_customers
FROM ${gold_latest_rows}
GROUP BY window_start
