SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY option_value) AS position
FROM (
    SELECT 'category' AS filter_name, category AS option_value FROM $categorised_orders
    UNION SELECT 'seller', seller_id FROM silver_orders
    UNION SELECT 'min_date', min(order_date)::VARCHAR FROM silver_orders
    UNION SELECT 'max_date', max(order_date)::VARCHAR FROM silver_orders
)
WHERE option_value IS NOT NULL
