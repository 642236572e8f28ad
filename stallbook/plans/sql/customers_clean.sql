SELECT customer_id, trim(email, e' \t\r\n') AS email, trim(city, e' \t\r\n') AS city,
       try_cast(regexp_extract(signup_date, '^\d{4}-\d\d-\d\d') AS DATE) AS signup_date
FROM raw_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq) = 1
