SELECT status_group, count(*) AS orders, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM $categorised_orders
GROUP BY status_group
