WITH bought AS (
    SELECT customer_id, brand, count(*) OVER (PARTITION BY brand) AS buyers
    FROM ${history_sales} WHERE brand IS NOT NULL AND customer_id <> '' GROUP BY customer_id, brand
)
SELECT a.brand AS brand_a, b.brand AS brand_b, a.buyers AS customers_a, b.buyers AS customers_b,
    count(*) AS customers_both,
    count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought AS a
JOIN bought AS b ON a.customer_id = b.customer_id AND a.brand < b.brand
GROUP BY 1, 2, 3, 4
