-- Means are taken in whole cents, where a half is an exact double and round() moves it away from zero.
SELECT day AS order_date,
       count(order_id) AS total_orders,
       coalesce(sum(total_amount) FILTER (status = 'completed'), 0)::DECIMAL(18, 2) AS total_revenue,
       (round(total_revenue * 100 / nullif(count(*) FILTER (status = 'completed'), 0)) / 100)::DECIMAL(12, 2)
           AS average_order_value,
       round(total_revenue * 0.1, 2)::DECIMAL(18, 2) AS total_commission
FROM $order_calendar LEFT JOIN silver_orders ON silver_orders.order_date = day
GROUP BY day
