SELECT category, seller_id, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS total_revenue, count(*) AS total_orders,
       coalesce(avg(total_amount), 0) AS average_order_value, count(DISTINCT seller_id) AS active_sellers
FROM $categorised_orders
GROUP BY CUBE (category, seller_id)
HAVING category IS NOT NULL OR grouping(category) = 1
