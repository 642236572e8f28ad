WITH changes AS (
    SELECT * EXCLUDE (batch_date)
    FROM $orders_reference_check
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC) = 1
)
SELECT changes.*,
       CASE WHEN held.order_id IS NULL THEN 'inserted' WHEN held = changes THEN 'unchanged' ELSE 'updated' END AS action
FROM changes LEFT JOIN silver_orders held ON held.order_id = changes.order_id
UNION ALL
SELECT *, 'kept' FROM silver_orders WHERE order_id NOT IN (SELECT order_id FROM changes)
