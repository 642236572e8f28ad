SELECT seq, batch_date, order_id,
       CASE WHEN flaw IS NOT NULL THEN flaw
            WHEN row_number() OVER (PARTITION BY batch_date, order_id, flaw ORDER BY seq) > 1 THEN 'duplicate'
            WHEN seller_id NOT IN (SELECT seller_id FROM $sellers_clean) THEN 'unknown_seller'
            WHEN product_id NOT IN (SELECT product_id FROM $products_clean) THEN 'unknown_product'
            WHEN customer_id NOT IN (SELECT customer_id FROM $customers_clean) THEN 'unknown_customer'
            ELSE 'kept' END AS outcome
FROM $typed_orders
