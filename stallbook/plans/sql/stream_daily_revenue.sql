WITH silver_orders AS (
    SELECT * FROM $orders_clean QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC) = 1
)
SELECT * FROM $daily_revenue WHERE total_orders > 0
