-- One row that is not stored gives every field its line even if the history is empty.
WITH padded AS (
    SELECT *, true AS is_stored FROM bronze_orders
    UNION ALL BY NAME
    SELECT false AS is_stored
), cells AS (
    SELECT * FROM (
        SELECT order_id, order_date, customer_id, customer_name, product_id, product_name, category,
            brand, payment_method, order_status, city, state, country, seller_id, is_stored
        FROM padded
    ) UNPIVOT INCLUDE NULLS (words FOR field_name IN (COLUMNS(* EXCLUDE (is_stored))))
    UNION ALL BY NAME
    SELECT * FROM (
        SELECT quantity::DOUBLE AS quantity, unit_price, discount, tax, shipping_cost, total_amount,
            is_stored
        FROM padded
    ) UNPIVOT INCLUDE NULLS (amount FOR field_name IN (COLUMNS(* EXCLUDE (is_stored))))
)
SELECT field_name, count(*) FILTER (is_stored) AS row_count,
    count(*) FILTER (is_stored AND words IS NULL AND amount IS NULL) AS null_count,
    count(*) FILTER (words = '' OR NOT isfinite(amount)) AS unusable_count,
    count(DISTINCT words) FILTER (words <> '')
        + count(DISTINCT amount) FILTER (isfinite(amount)) AS distinct_count,
    min(amount) FILTER (isfinite(amount)) AS min_value,
    max(amount) FILTER (isfinite(amount)) AS max_value, max(length(words))::INTEGER AS max_length
FROM cells
GROUP BY field_name
