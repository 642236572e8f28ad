SELECT strftime(invoice_date, '%Y-%m') AS year_month, count(DISTINCT invoice) AS n_orders,
       count(DISTINCT customer_id) AS n_customers, sum(transaction_amount)::DECIMAL(18, 2) AS total_revenue
FROM invoice_lines
GROUP BY year_month
