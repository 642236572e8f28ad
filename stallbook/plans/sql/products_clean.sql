SELECT * EXCLUDE (seq, flaw)
FROM $typed_products
WHERE flaw IS NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq) = 1
