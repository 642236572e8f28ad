WITH clean AS (
    SELECT *,
           seller_id IN (SELECT seller_id FROM $sellers_clean)
           AND product_id IN (SELECT product_id FROM $products_clean)
           AND customer_id IN (SELECT customer_id FROM $customers_clean) AS loadable
    FROM $typed_orders
    WHERE flaw IS DISTINCT FROM 'missing_field' AND quantity >= 1 AND NOT negative
    QUALIFY row_number() OVER (PARTITION BY batch_date, order_id ORDER BY seq) = 1
), days AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS day FROM raw_orders
), counts AS (
    SELECT day AS batch_date,
           (SELECT count(*) FROM raw_orders r WHERE r.batch_date = day) AS n_raw,
           count(seq) AS n_clean,
           count(*) FILTER (order_date > DATE '2026-08-05') AS n_future,
           count(*) FILTER (loadable) AS n_loadable,
           count(*) FILTER (loadable AND status IS NULL) AS n_null_status,
           count(*) FILTER (loadable AND order_date <> day) AS n_other_date
    FROM days LEFT JOIN clean ON clean.batch_date = day
    GROUP BY day
)
SELECT *,
       CASE WHEN n_raw = 0 THEN 'no_data' WHEN n_clean = 0 THEN 'no_valid_orders'
            WHEN n_future > 0 THEN 'future_dates' WHEN n_loadable = 0 THEN 'no_known_references'
            WHEN n_null_status > 0 THEN 'null_status' ELSE 'ok' END AS verdict
FROM counts
