WITH batch AS (
    SELECT * FROM $readable_documents WHERE dt = (SELECT min(dt) FROM bronze_documents)
), raw_orders AS (
    SELECT * FROM $document_orders WHERE batch_date = (SELECT min(dt) FROM bronze_documents)
), raw_sellers AS (
    SELECT 0 AS seq, r ->> 'seller_id' AS seller_id, r ->> 'name' AS name, '' AS country, '' AS joined_date
    FROM (SELECT unnest(json_extract(doc, '$.sellers[*]')) AS r FROM batch)
), raw_products AS (
    SELECT 0 AS seq, r ->> 'product_id' AS product_id, r ->> 'name' AS name, '' AS category,
           r ->> 'base_price' AS base_price
    FROM (SELECT unnest(json_extract(doc, '$.products[*]')) AS r FROM batch)
), raw_customers AS (
    SELECT 0 AS seq, r ->> 'customer_id' AS customer_id, '' AS email, '' AS city, '' AS signup_date
    FROM (SELECT unnest(json_extract(doc, '$.customers[*]')) AS r FROM batch)
), accepted AS $orders_reference_check
SELECT *
FROM silver_orders
WHERE order_date NOT IN (SELECT batch_date FROM accepted) AND order_id NOT IN (SELECT order_id FROM accepted)
UNION ALL
SELECT * EXCLUDE (batch_date) FROM accepted
