WITH raw_orders AS $document_orders
SELECT * EXCLUDE (batch_date), batch_date,
       seller_id IN (SELECT seller_id FROM silver_sellers)
       AND product_id IN (SELECT product_id FROM silver_products)
       AND customer_id IN (SELECT customer_id FROM silver_customers) AS references_known
FROM $orders_clean
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC) = 1
