SELECT DISTINCT kafka_partition, kafka_offset, order_id, seller_id, total_amount,
    quantity * unit_price * (1 - discount) + tax + shipping_cost AS expected_total,
    total_amount - expected_total AS difference
FROM ${history_sales}
WHERE isfinite(unit_price) AND isfinite(discount) AND isfinite(tax) AND isfinite(shipping_cost)
    AND abs(difference) > 0.015
