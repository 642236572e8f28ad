WITH fences AS (
    SELECT seller_id, quantile_cont((total_amount * 100)::DOUBLE, [0.25, 0.75]) AS q,
           q[2] + 1.5 * (q[2] - q[1]) AS cents
    FROM silver_orders
    GROUP BY seller_id
)
SELECT order_id, seller_id, total_amount, cents / 100 AS threshold_value
FROM silver_orders JOIN fences USING (seller_id)
WHERE (total_amount * 100)::DOUBLE > cents
