-- The job estimates the column of that name.
SELECT 'kpi' AS panel,
    unnest(['total_orders', 'total_revenue', 'avg_order_value', 'unique_customers']) AS label,
    unnest([total_orders, total_revenue, avg_order_value, NULL]) AS figure,
    unnest([NULL, NULL, NULL, unique_customers]) AS estimate
FROM ${kpi_summary}
UNION ALL
SELECT 'category', category, gold_rows, NULL FROM ${top_categories}
UNION ALL
SELECT 'payment', payment_method, gold_rows, NULL FROM ${payment_method_distribution}
UNION ALL
SELECT 'trend', unnest(['slope', 'intercept']), unnest([slope, intercept]), NULL
FROM ${revenue_orders_fit}
WHERE EXISTS ${gold_rebuild}
