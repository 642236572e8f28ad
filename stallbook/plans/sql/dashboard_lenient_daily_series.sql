SELECT order_date,
       sum(if(isfinite(try_cast(amount AS DOUBLE)), try_cast(amount AS DOUBLE), 0)) AS revenue,
       sum(if(isfinite(try_cast(quantity AS DOUBLE)), try_cast(quantity AS DOUBLE), 0)) AS total_quantity,
       count(DISTINCT order_id) AS total_orders
FROM $order_record_values
WHERE order_date IS NOT NULL
GROUP BY order_date
