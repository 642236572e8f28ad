SELECT * EXCLUDE (seq, flaw)
FROM $typed_sellers
WHERE flaw IS NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY seq) = 1
