-- Without the members' keys, whose values are the job's own choice.
WITH facts AS (
    SELECT DISTINCT *, (kafka_timestamp, kafka_partition, kafka_offset) AS sent
    FROM ${silver_rebuild}
), customers AS (
    SELECT customer_id, arg_max(customer_name, sent) AS customer_name FROM facts GROUP BY 1
), products AS (
    SELECT product_id, arg_max(product_name, sent) AS product_name,
        arg_max(category, sent) AS category, arg_max(brand, sent) AS brand
    FROM facts GROUP BY 1
)
SELECT kafka_partition, kafka_offset, order_id, order_status, payment_method, seller_id,
    customer_id, customers.customer_name, product_id, products.product_name, products.category,
    products.brand, country, state, city, order_date, "year", "quarter", "month", day_of_week,
    quantity, total_amount, net_revenue
FROM facts LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
