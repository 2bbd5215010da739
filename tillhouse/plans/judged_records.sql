-- Every non-empty CSV record below a header, typed, with the first field that is missing or bad.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || record_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda field: CASE WHEN starts_with(field, '"')
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_extract(field, '^"(?:[^"]|"")*"?([^,]*)', 1)
            ELSE field END) AS fields
    FROM export_records
), named AS (
    SELECT record.file_id, record.record_no, record.record_text, record.fields,
        coalesce(header.fields, []) AS names,
        ['OrderID', 'OrderDate', 'CustomerID', 'CustomerName', 'ProductID', 'ProductName',
         'Category', 'Brand', 'Quantity', 'UnitPrice', 'Discount', 'Tax', 'ShippingCost',
         'TotalAmount', 'PaymentMethod', 'OrderStatus', 'City', 'State', 'Country', 'SellerID'
        ] AS wire
    FROM split AS record
    LEFT JOIN split AS header ON header.file_id = record.file_id AND header.record_no = 0
    WHERE record.record_no <> 0 AND record.record_text <> ''
), picked AS (
    SELECT *, list_filter(wire, lambda name: NOT list_contains(names, name))[1] AS missing,
        list_transform(wire, lambda name: fields[list_position(names, name)]) AS texts
    FROM named
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(texts[9], '\s*[+-]?\d+\s*')
            THEN try_cast(texts[9] AS BIGINT) END AS quantity,
        list_transform(texts[10:14], lambda amount: CASE WHEN regexp_full_match(
            amount, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*')
            THEN try_cast(trim(amount) AS DOUBLE) END) AS amounts
    FROM picked
)
SELECT file_id, record_no, record_text, missing,
    coalesce(missing, CASE WHEN quantity IS NULL THEN 'Quantity' END,
        wire[9 + list_position(amounts, NULL)]) AS bad_field,
    texts[1] AS order_id, texts[2] AS order_date, texts[3] AS customer_id,
    texts[4] AS customer_name, texts[5] AS product_id, texts[6] AS product_name,
    texts[7] AS category, texts[8] AS brand, quantity, amounts[1] AS unit_price,
    amounts[2] AS discount, amounts[3] AS tax, amounts[4] AS shipping_cost,
    amounts[5] AS total_amount, texts[15] AS payment_method, texts[16] AS order_status,
    texts[17] AS city, texts[18] AS state, texts[19] AS country, texts[20] AS seller_id
FROM typed
