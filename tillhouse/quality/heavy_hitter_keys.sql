SELECT field_name, field_value, count(*) AS estimated_rows,
    (SELECT count(*) FROM bronze_orders) AS total_rows
FROM bronze_orders UNPIVOT (field_value FOR field_name IN (customer_id, product_id, seller_id))
GROUP BY field_name, field_value
HAVING 100 * count(*) >= (SELECT count(*) FROM bronze_orders)
