WITH banded AS (
    SELECT *, CASE WHEN discount IS NULL OR isnan(discount) OR discount < 0 OR discount > 1
        THEN 'invalid' WHEN discount = 0 THEN 'none' WHEN discount <= 0.1 THEN 'low'
        WHEN discount <= 0.25 THEN 'medium' ELSE 'high' END AS band
    FROM ${history_sales} WHERE isfinite(unit_price)
)
SELECT category, band, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
    sum(quantity * unit_price) AS revenue,
    sum(quantity * unit_price * discount) FILTER (band <> 'invalid') AS discount_amount,
    revenue - discount_amount AS net_revenue
FROM banded
GROUP BY category, band
