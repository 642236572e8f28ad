WITH records AS (
    SELECT 'orders' AS entity, order_id AS key_value,
           [seller_id, customer_id, product_id, quantity, unit_price, total_amount, status, dt] AS version
    FROM raw_orders
    UNION ALL SELECT 'sellers', seller_id, [name, country, joined_date] FROM raw_sellers
    UNION ALL SELECT 'products', product_id, [name, category, base_price] FROM raw_products
    UNION ALL SELECT 'customers', customer_id, [email, city, signup_date] FROM raw_customers
)
SELECT entity, key_value, if(key_value IS NULL, 'null_key', 'repeated_key') AS violation,
       count(*) AS n_rows, count(DISTINCT version) AS n_versions
FROM records
GROUP BY entity, key_value
HAVING key_value IS NULL OR count(*) > 1
