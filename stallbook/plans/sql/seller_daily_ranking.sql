SELECT seller_id, name AS seller_name, order_date, count(*) AS total_orders,
       sum(total_amount)::DECIMAL(18, 2) AS revenue,
       (round(revenue * 100 / total_orders) / 100)::DECIMAL(12, 2) AS average_order_value,
       row_number() OVER (PARTITION BY order_date ORDER BY revenue DESC, seller_id)::INTEGER AS rank
FROM silver_orders LEFT JOIN silver_sellers USING (seller_id)
WHERE status = 'completed'
GROUP BY seller_id, name, order_date
