SELECT seq, product_id, name, category, try_cast(price AS DECIMAL(12, 2)) AS base_price,
       CASE WHEN product_id IS NULL THEN 'missing_key'
            WHEN coalesce(name, '') = '' THEN 'missing_name'
            WHEN base_price IS NOT NULL AND try_cast(price AS DOUBLE) < 0 THEN 'negative_price' END AS flaw
FROM (
    SELECT seq, product_id, trim(name, e' \t\r\n') AS name, trim(category, e' \t\r\n') AS category,
           nullif(regexp_extract(base_price, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '') AS price
    FROM raw_products
)
