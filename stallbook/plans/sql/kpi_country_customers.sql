SELECT country, count(*) AS n_customers, sum(total_spend)::DECIMAL(18, 2) AS total_revenue,
       avg(avg_order_value) AS avg_order_value, avg(recency) AS avg_recency_days,
       100 * avg(high_value_customer) AS pct_high_value, DATE '2026-08-05' AS run_date
FROM $customer_profile
WHERE country IS NOT NULL
GROUP BY country
