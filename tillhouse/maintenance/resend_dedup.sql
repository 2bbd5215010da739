SELECT kafka_partition, kafka_offset, kafka_timestamp, order_id, order_status, quantity,
    total_amount, count(*) OVER copies AS copy_count
FROM bronze_orders
WINDOW copies AS (
    PARTITION BY order_id, order_date, customer_id, customer_name, product_id, product_name,
        category, brand, quantity, unit_price, discount, tax, shipping_cost, total_amount,
        payment_method, order_status, city, state, country, seller_id
    ORDER BY kafka_timestamp, kafka_partition, kafka_offset
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER copies = 1
