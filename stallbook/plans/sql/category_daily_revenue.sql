SELECT category, order_date, count(*) AS total_orders, sum(total_amount)::DECIMAL(18, 2) AS revenue,
       (round(revenue * 100 / total_orders) / 100)::DECIMAL(12, 2) AS average_order_value
FROM $categorised_orders
WHERE status = 'completed'
GROUP BY category, order_date
