SELECT seller_id, order_date, 'seller_daily_revenue' AS metric, value,
       (round(earlier * 100 / days) / 100)::DECIMAL(18, 2) AS expected_value,
       (round(earlier * 700 / (10 * days)) / 100)::DECIMAL(18, 2) AS threshold,
       coalesce(value * 10 * days < earlier * 7, false) AS is_anomaly,
       if(is_anomaly, 'Revenue drop', 'Normal') AS anomaly_type
FROM (
    SELECT *, sum(value) OVER baseline AS earlier, count(*) OVER baseline AS days
    FROM $sale_days
    WINDOW baseline AS (PARTITION BY seller_id ORDER BY order_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
