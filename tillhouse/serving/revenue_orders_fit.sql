SELECT count(*) AS point_count, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), pow(corr(y, x), 2), NULL) AS r_squared
FROM (SELECT total_orders AS x, total_revenue AS y FROM ${gold_latest_rows})
WHERE isfinite(y)
