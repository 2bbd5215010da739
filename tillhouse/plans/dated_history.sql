-- The history with its order date as a date, or null where it is not exactly yyyy-MM-dd.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
        THEN try_cast(order_date AS DATE) END AS order_date)
FROM bronze_orders
