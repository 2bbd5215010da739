SELECT field_name, spelling, count(*) AS row_count,
    first(spelling) OVER (PARTITION BY field_name, lower(trim(spelling, ' '))
        ORDER BY count(*) DESC, spelling) AS usual_spelling
FROM bronze_orders UNPIVOT (
    spelling FOR field_name IN (category, brand, payment_method, order_status, city, state, country))
GROUP BY field_name, spelling
QUALIFY spelling <> usual_spelling
