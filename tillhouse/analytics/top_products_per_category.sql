WITH named AS (
    SELECT category, year(order_date)::INTEGER AS "year", product_id, product_name,
        count(product_name) AS uses, sum(quantity) AS units, sum(total_amount) AS revenue
    FROM ${history_sales}
    WHERE order_date IS NOT NULL AND category IS NOT NULL AND product_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT category, "year", (row_number() OVER (
        PARTITION BY category, "year" ORDER BY sum(units) DESC, product_id))::INTEGER AS rank_no,
    product_id, first(product_name ORDER BY uses DESC, product_name) AS product_name,
    sum(units)::BIGINT AS units, sum(revenue) AS total_revenue
FROM named
GROUP BY category, "year", product_id
QUALIFY rank_no <= 5
