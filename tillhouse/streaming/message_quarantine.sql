WITH examined AS (
    SELECT kafka_partition, kafka_offset, body,
        coalesce(octet_length(payload), 0)::BIGINT AS payload_bytes,
        list_filter(
            ['OrderID', 'OrderDate', 'CustomerID', 'CustomerName', 'ProductID', 'ProductName',
             'Category', 'Brand', 'Quantity', 'UnitPrice', 'Discount', 'Tax', 'ShippingCost',
             'TotalAmount', 'PaymentMethod', 'OrderStatus', 'City', 'State', 'Country', 'SellerID'],
            lambda name: NOT json_exists(body, name))[1] AS missing,
        list_filter(
            ['Quantity', 'UnitPrice', 'Discount', 'Tax', 'ShippingCost', 'TotalAmount'],
            lambda name, i: json_type(body, name) <> 'NULL'
                AND [quantity, unit_price, discount, tax, shipping_cost, total_amount][i] IS NULL
        )[1] AS misfit
    FROM ${message_objects} AS objects
    JOIN ${decoded_messages} AS decoded USING (kafka_partition, kafka_offset)
)
SELECT kafka_partition, kafka_offset,
    CASE WHEN payload_bytes = 0 THEN 'empty' WHEN body IS NULL THEN 'malformed'
        WHEN missing IS NOT NULL THEN 'missing_field' WHEN misfit IS NOT NULL THEN 'wrong_type'
    END AS reason,
    coalesce(missing, misfit) AS bad_field, payload_bytes
FROM examined
WHERE reason IS NOT NULL
