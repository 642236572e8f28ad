SELECT customer_id, sum(total_amount)::DECIMAL(18, 2) AS total_spend, sum(quantity)::BIGINT AS total_quantity,
       count(*) AS purchase_frequency, count(DISTINCT product_id) AS unique_products,
       avg(total_amount) AS avg_order_value, min(order_date) AS first_purchase_date,
       max(order_date) AS last_purchase_date
FROM silver_orders
GROUP BY customer_id
