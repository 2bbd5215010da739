SELECT order_date, "year", "month", "quarter", day_of_week, quantity, unit_price, discount, tax,
    shipping_cost, total_amount, revenue,
    nullif(COLUMNS([
        'order_id', 'customer_id', 'customer_name', 'product_id', 'product_name', 'category',
        'brand', 'payment_method', 'order_status', 'city', 'state', 'country', 'seller_id']), '')
FROM ${silver_rebuild}
WHERE "year" = 2020 AND "month" = 1
ORDER BY kafka_timestamp, kafka_partition, kafka_offset
LIMIT 1000
