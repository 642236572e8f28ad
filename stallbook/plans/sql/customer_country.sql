SELECT customer_id, country, count(*) AS n_orders
FROM silver_orders JOIN silver_sellers USING (seller_id)
WHERE country IS NOT NULL
GROUP BY customer_id, country
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n_orders DESC, country) = 1
