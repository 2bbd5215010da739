-- Every message with its envelope and the twenty order fields.
WITH opened AS (
    SELECT *, list_transform(
        ['UnitPrice', 'Discount', 'Tax', 'ShippingCost', 'TotalAmount'],
        lambda name: CASE WHEN json_type(body, name) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(body, name) AS DOUBLE) END) AS amounts
    FROM ${message_objects}
)
SELECT kafka_timestamp, topic, kafka_partition, kafka_offset,
    body ->> 'OrderID' AS order_id, body ->> 'OrderDate' AS order_date,
    body ->> 'CustomerID' AS customer_id, body ->> 'CustomerName' AS customer_name,
    body ->> 'ProductID' AS product_id, body ->> 'ProductName' AS product_name,
    body ->> 'Category' AS category, body ->> 'Brand' AS brand,
    CASE WHEN json_type(body, 'Quantity') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(body ->> 'Quantity' AS INTEGER) END AS quantity,
    amounts[1] AS unit_price, amounts[2] AS discount, amounts[3] AS tax,
    amounts[4] AS shipping_cost, amounts[5] AS total_amount,
    body ->> 'PaymentMethod' AS payment_method, body ->> 'OrderStatus' AS order_status,
    body ->> 'City' AS city, body ->> 'State' AS state, body ->> 'Country' AS country,
    body ->> 'SellerID' AS seller_id
FROM opened
