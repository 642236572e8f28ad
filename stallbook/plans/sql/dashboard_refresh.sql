WITH orders AS $categorised_orders,
selected AS (
    SELECT 'default' AS selection, * FROM orders
    UNION ALL SELECT 'category', * FROM orders
        WHERE order_date BETWEEN '2026-04-01' AND '2026-06-15' AND category = 'Garden'
    UNION ALL SELECT 'seller', * FROM orders
        WHERE order_date BETWEEN '2026-02-01' AND '2026-04-30' AND seller_id = 'S00000001'
), items AS (
    SELECT selection, unnest(['cards', 'daily', 'category', 'status', 'top_sellers']) AS dataset,
           unnest(['all', order_date::VARCHAR, coalesce(category, 'Autres'), status_group, seller_id]) AS item,
           seller_id, total_amount
    FROM selected
    UNION ALL SELECT unnest(['default', 'category', 'seller']), 'cards', 'all', NULL, NULL
)
SELECT selection, dataset, item, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
       count(total_amount) AS orders, count(DISTINCT seller_id) AS active_sellers
FROM items
GROUP BY selection, dataset, item
QUALIFY dataset <> 'top_sellers'
     OR row_number() OVER (PARTITION BY selection, dataset ORDER BY revenue DESC, item) <= 10
