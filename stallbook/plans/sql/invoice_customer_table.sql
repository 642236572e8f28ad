WITH countries AS (
    SELECT customer_id, country
    FROM invoice_lines
    WHERE country IS NOT NULL
    GROUP BY customer_id, country
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1
), totals AS (
    SELECT customer_id, sum(transaction_amount)::DECIMAL(18, 2) AS total_spend,
           count(DISTINCT invoice) AS purchase_frequency, sum(quantity)::BIGINT AS total_quantity,
           total_spend * 100 / (100 * purchase_frequency) AS avg_order_value,
           count(DISTINCT stock_code) AS unique_products,
           ((SELECT max(invoice_date)::DATE FROM invoice_lines) - max(invoice_date)::DATE)::INTEGER AS recency,
           ((SELECT max(invoice_date)::DATE FROM invoice_lines) - min(invoice_date)::DATE)::INTEGER AS tenure,
           min(invoice_date)::DATE AS first_purchase_date, max(invoice_date)::DATE AS last_purchase_date,
           total_quantity / purchase_frequency AS avg_quantity_per_order, avg(price) AS avg_product_price
    FROM invoice_lines
    GROUP BY customer_id
)
SELECT customer_id, country, totals.* EXCLUDE (customer_id),
       purchase_frequency / greatest(tenure / 30.4375, 1) AS purchase_frequency_per_month,
       (total_spend::DOUBLE > median(total_spend::DOUBLE) OVER ())::INTEGER AS high_value_customer
FROM totals LEFT JOIN countries USING (customer_id)
