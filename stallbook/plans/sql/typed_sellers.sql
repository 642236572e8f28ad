SELECT *, CASE WHEN seller_id IS NULL THEN 'missing_key' WHEN coalesce(name, '') = '' THEN 'missing_name' END AS flaw
FROM (
    SELECT seq, seller_id, trim(name, e' \t\r\n') AS name, trim(country, e' \t\r\n') AS country,
           try_cast(regexp_extract(joined_date, '^\d{4}-\d\d-\d\d') AS DATE) AS joined_date
    FROM raw_sellers
)
