WITH members AS (
    SELECT kafka_timestamp, unnest(json_keys(body)) AS field_name,
        unnest(json_type(body, '$.*')) AS kind
    FROM ${message_objects}
)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN 'number' ELSE lower(kind) END AS json_type,
    count(*) AS message_count, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
    field_name IN (
        'OrderID', 'OrderDate', 'CustomerID', 'CustomerName', 'ProductID', 'ProductName',
        'Category', 'Brand', 'Quantity', 'UnitPrice', 'Discount', 'Tax', 'ShippingCost',
        'TotalAmount', 'PaymentMethod', 'OrderStatus', 'City', 'State', 'Country', 'SellerID'
    ) AS is_declared
FROM members
GROUP BY 1, 2
