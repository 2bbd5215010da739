SELECT file_id,
    bool_or(record_no = 0 AND list_has_all(
        string_split(replace(raw.record_text, '"', ''), ','),
        ['OrderID', 'OrderDate', 'CustomerID', 'CustomerName', 'ProductID', 'ProductName',
         'Category', 'Brand', 'Quantity', 'UnitPrice', 'Discount', 'Tax', 'ShippingCost',
         'TotalAmount', 'PaymentMethod', 'OrderStatus', 'City', 'State', 'Country', 'SellerID'])
    ) AS header_ok,
    count(*) FILTER (record_no <> 0) AS record_count,
    count(*) FILTER (record_no <> 0 AND raw.record_text = '') AS blank_count,
    count(judged.record_text) FILTER (bad_field IS NULL) AS sent_count,
    count(bad_field) AS rejected_count
FROM export_records AS raw
LEFT JOIN ${judged_records} AS judged USING (file_id, record_no)
GROUP BY file_id
