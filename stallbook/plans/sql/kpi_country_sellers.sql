SELECT country, count(DISTINCT customer_id) AS n_customers, sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       (round(total_revenue * 100 / count(*)) / 100)::DECIMAL(14, 2) AS avg_order_value,
       0::DECIMAL(10, 2) AS avg_recency_days, 0::DECIMAL(5, 2) AS pct_high_value, DATE '2026-08-05' AS run_date
FROM silver_orders JOIN silver_sellers USING (seller_id)
WHERE country IS NOT NULL
GROUP BY country
