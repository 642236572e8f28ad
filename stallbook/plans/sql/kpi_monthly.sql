SELECT strftime(order_date, '%Y-%m') AS year_month, date_trunc('month', min(order_date))::DATE AS month_date,
       count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue, DATE '2026-08-05' AS run_date
FROM silver_orders
GROUP BY year_month
