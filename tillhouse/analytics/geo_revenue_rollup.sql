WITH sales AS ${history_sales}
SELECT 'city' AS geo_level, country, state, city, count(*) AS sale_count,
    sum(total_amount) AS total_revenue,
    sum(total_amount) / sum(sum(total_amount)) OVER (PARTITION BY country, state) AS parent_share
FROM sales GROUP BY country, state, city
UNION ALL
SELECT 'state', country, state, NULL, count(*), sum(total_amount),
    sum(total_amount) / sum(sum(total_amount)) OVER (PARTITION BY country)
FROM sales GROUP BY country, state
UNION ALL
SELECT 'country', country, NULL, NULL, count(*), sum(total_amount),
    sum(total_amount) / sum(sum(total_amount)) OVER ()
FROM sales GROUP BY country
