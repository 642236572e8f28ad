WITH pairs AS (
    SELECT 'sellers' AS entity, a.seller_id AS old_id, b.seller_id AS new_id,
           concat_ws(',', if(a.name IS DISTINCT FROM b.name, 'name', NULL),
                     if(a.country IS DISTINCT FROM b.country, 'country', NULL),
                     if(a.joined_date IS DISTINCT FROM b.joined_date, 'joined_date', NULL)) AS differing
    FROM silver_sellers a FULL JOIN $sellers_clean b ON a.seller_id = b.seller_id
    UNION ALL
    SELECT 'products', a.product_id, b.product_id,
           concat_ws(',', if(a.name IS DISTINCT FROM b.name, 'name', NULL),
                     if(a.category IS DISTINCT FROM b.category, 'category', NULL),
                     if(a.base_price IS DISTINCT FROM b.base_price, 'base_price', NULL))
    FROM silver_products a FULL JOIN $products_clean b ON a.product_id = b.product_id
    UNION ALL
    SELECT 'customers', a.customer_id, b.customer_id,
           concat_ws(',', if(a.email IS DISTINCT FROM b.email, 'email', NULL),
                     if(a.city IS DISTINCT FROM b.city, 'city', NULL),
                     if(a.signup_date IS DISTINCT FROM b.signup_date, 'signup_date', NULL))
    FROM silver_customers a FULL JOIN $customers_clean b ON a.customer_id = b.customer_id
)
SELECT entity, coalesce(old_id, new_id) AS member_id,
       CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       if(old_id = new_id, differing, NULL) AS changed_columns
FROM pairs
WHERE old_id IS DISTINCT FROM new_id OR differing <> ''
