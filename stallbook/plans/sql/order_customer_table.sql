WITH invoice_lines AS (
    SELECT order_id AS invoice, product_id AS stock_code, quantity, order_date AS invoice_date,
           (round(total_amount * 100 / nullif(quantity, 0)) / 100)::DECIMAL(12, 2) AS price,
           customer_id, country, total_amount AS transaction_amount
    FROM silver_orders LEFT JOIN silver_sellers USING (seller_id)
)
SELECT * FROM $invoice_customer_table
