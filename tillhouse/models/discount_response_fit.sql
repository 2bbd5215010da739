SELECT product_id, count(*) AS sale_count, regr_slope(quantity, discount) AS slope,
    regr_intercept(quantity, discount) AS intercept, intercept + 0.2 * slope AS units_at_20
FROM ${history_sales}
WHERE product_id IS NOT NULL AND discount BETWEEN 0 AND 1 AND NOT isnan(discount)
GROUP BY product_id
HAVING count(*) >= 30 AND count(DISTINCT discount) >= 2
