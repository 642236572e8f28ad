WITH sales AS $sale_days,
series AS (
    SELECT seller_id,
           unnest(generate_series(min(order_date), (SELECT max(order_date) FROM silver_orders), INTERVAL 1 DAY))::DATE
               AS order_date
    FROM sales
    GROUP BY seller_id
), baselines AS (
    SELECT seller_id, order_date, coalesce(sales.value, 0) AS value, sales.value IS NULL AS is_silent,
           sum(coalesce(sales.value, 0)) OVER baseline AS earlier, count(*) OVER baseline AS days
    FROM series LEFT JOIN sales USING (seller_id, order_date)
    WINDOW baseline AS (PARTITION BY seller_id ORDER BY order_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT seller_id, order_date, value,
       (round(earlier * 100 / days) / 100)::DECIMAL(18, 2) AS expected_value,
       (round(earlier * 700 / (10 * days)) / 100)::DECIMAL(18, 2) AS threshold,
       is_silent
FROM baselines
WHERE value * 10 * days < earlier * 7
