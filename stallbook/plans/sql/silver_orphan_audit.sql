WITH orphaned AS (
    SELECT 'sellers' AS entity, seller_id AS member_id, * FROM silver_orders ANTI JOIN silver_sellers USING (seller_id)
    UNION ALL SELECT 'products', product_id, * FROM silver_orders ANTI JOIN silver_products USING (product_id)
    UNION ALL SELECT 'customers', customer_id, * FROM silver_orders ANTI JOIN silver_customers USING (customer_id)
)
SELECT entity, member_id, count(*) AS n_orders, sum(total_amount)::DECIMAL(18, 2) AS total_amount,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM orphaned
GROUP BY entity, member_id
