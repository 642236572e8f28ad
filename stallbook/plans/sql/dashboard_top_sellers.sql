SELECT row_number() OVER (ORDER BY sum(total_amount) DESC, seller_id)::INTEGER AS rank, seller_id,
       sum(total_amount)::DECIMAL(18, 2) AS revenue, count(*) AS orders,
       (round_even(revenue * 100 / orders, 0) / 100)::DECIMAL(12, 2) AS average_order_value
FROM silver_orders
GROUP BY seller_id
QUALIFY rank <= 10
