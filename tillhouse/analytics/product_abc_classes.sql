WITH products AS (
    SELECT product_id, sum(round(total_amount * 100)::BIGINT)::BIGINT AS revenue_cents
    FROM ${history_sales} WHERE product_id IS NOT NULL GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER falling AS rank_no,
        (sum(revenue_cents) OVER falling)::BIGINT AS cumulative_cents,
        sum(revenue_cents) OVER () AS all_cents
    FROM products
    WINDOW falling AS (ORDER BY revenue_cents DESC, product_id)
)
SELECT * EXCLUDE (all_cents),
    CASE WHEN 100 * (cumulative_cents - revenue_cents) < 80 * all_cents THEN 'A'
        WHEN 100 * (cumulative_cents - revenue_cents) < 95 * all_cents THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
