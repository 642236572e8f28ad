WITH members AS (
    SELECT 'sellers' AS entity, seq, seller_id AS id, flaw FROM $typed_sellers
    UNION ALL SELECT 'products', seq, product_id, flaw FROM $typed_products
    UNION ALL SELECT 'customers', seq, customer_id, if(customer_id IS NULL, 'missing_key', NULL) FROM raw_customers
), outcomes AS (
    SELECT 'orders' AS entity, outcome FROM $order_outcomes
    UNION ALL
    SELECT entity, coalesce(flaw, if(seq > min(seq) OVER (PARTITION BY entity, id, flaw), 'duplicate', 'kept'))
    FROM members
)
SELECT entity, outcome, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER (PARTITION BY entity) AS pct
FROM outcomes
GROUP BY entity, outcome
