WITH usual AS (
    SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS usual_price
    FROM bronze_orders WHERE unit_price > 0 AND isfinite(unit_price) GROUP BY product_id
)
SELECT kafka_partition, kafka_offset, order_id, product_id, unit_price, usual_price,
    if(unit_price > usual_price, 'high', 'low') AS direction
FROM ${decoded_messages} AS decoded
JOIN usual USING (product_id)
WHERE unit_price > 0 AND isfinite(unit_price)
    AND (unit_price > 2.5 * usual_price OR usual_price > 2.5 * unit_price)
