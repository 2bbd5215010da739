SELECT payment_method, count(*) AS gold_rows, count(*) / sum(count(*)) OVER () AS share
FROM ${gold_latest_rows}
WHERE payment_method IS NOT NULL
GROUP BY payment_method
