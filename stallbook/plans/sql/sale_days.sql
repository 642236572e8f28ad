SELECT seller_id, order_date, sum(total_amount)::DECIMAL(18, 2) AS value
FROM silver_orders
WHERE status = 'completed'
GROUP BY seller_id, order_date
