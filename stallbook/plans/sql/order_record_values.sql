-- The raw order records with their date, and their numbers as text where they have the shape of one.
SELECT * EXCLUDE (quantity, total_amount),
       try_cast(regexp_extract(dt, '^\d{4}-\d\d-\d\d') AS DATE) AS order_date,
       nullif(regexp_extract(quantity, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '') AS quantity,
       nullif(regexp_extract(total_amount, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1), '') AS amount
FROM raw_orders
