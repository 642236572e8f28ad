WITH metrics AS (
    SELECT customer_id, email, city, signup_date,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS total_spend,
           count(order_id) AS purchase_frequency,
           coalesce(sum(total_amount) * 100 / (100 * purchase_frequency), 0) AS avg_order_value,
           count(DISTINCT product_id) AS unique_products,
           coalesce((SELECT max(order_date) FROM silver_orders) - max(order_date), 0)::INTEGER AS recency,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
           coalesce(sum(quantity) / purchase_frequency, 0) AS avg_quantity_per_order,
           ((SELECT max(order_date) FROM silver_orders) - signup_date)::INTEGER AS tenure
    FROM silver_customers LEFT JOIN silver_orders USING (customer_id)
    GROUP BY customer_id, email, city, signup_date
)
SELECT *, (total_spend::DOUBLE > median(total_spend::DOUBLE) OVER ())::INTEGER AS high_value_customer FROM metrics
