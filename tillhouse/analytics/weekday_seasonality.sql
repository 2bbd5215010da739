SELECT *, list_position(
    [sun_units, mon_units, tue_units, wed_units, thu_units, fri_units, sat_units],
    greatest(sun_units, mon_units, tue_units, wed_units, thu_units, fri_units, sat_units)
)::INTEGER AS peak_day
FROM (
    SELECT category, quarter(order_date)::INTEGER AS "quarter",
        sum(if(dayofweek(order_date) = 0, quantity, 0))::BIGINT AS sun_units,
        sum(if(dayofweek(order_date) = 1, quantity, 0))::BIGINT AS mon_units,
        sum(if(dayofweek(order_date) = 2, quantity, 0))::BIGINT AS tue_units,
        sum(if(dayofweek(order_date) = 3, quantity, 0))::BIGINT AS wed_units,
        sum(if(dayofweek(order_date) = 4, quantity, 0))::BIGINT AS thu_units,
        sum(if(dayofweek(order_date) = 5, quantity, 0))::BIGINT AS fri_units,
        sum(if(dayofweek(order_date) = 6, quantity, 0))::BIGINT AS sat_units
    FROM ${history_sales} WHERE order_date IS NOT NULL GROUP BY 1, 2
)
