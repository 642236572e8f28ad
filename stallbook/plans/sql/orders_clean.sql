SELECT * EXCLUDE (seq, negative, flaw)
FROM $typed_orders
WHERE flaw IS NULL
QUALIFY row_number() OVER (PARTITION BY batch_date, order_id ORDER BY seq) = 1
