SELECT order_id AS invoice, customer_id, seller_id, product_id, order_date AS invoice_date, quantity,
       total_amount AS transaction_amount, status, category
FROM $categorised_orders
