-- The stored orders with their month, their product's category and the dashboard's reading of their status.
SELECT orders.*, category, strftime(order_date, '%Y-%m') AS year_month,
       lower(regexp_replace(status, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
           IN ('cancelled', 'canceled', 'annulée', 'annulee', 'cancel', 'refunded', 'rejected') AS cancelled,
       if(cancelled, 'Commandes annulées', 'Commandes validées') AS status_group
FROM silver_orders orders LEFT JOIN silver_products USING (product_id)
