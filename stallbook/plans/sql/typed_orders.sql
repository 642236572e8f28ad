SELECT *,
       CASE WHEN order_id IS NULL OR seller_id IS NULL OR customer_id IS NULL OR product_id IS NULL
                 OR order_date IS NULL OR quantity IS NULL OR total_amount IS NULL THEN 'missing_field'
            WHEN status IS NULL THEN 'missing_status'
            WHEN quantity < 1 OR negative THEN 'out_of_range'
            WHEN order_date > DATE '2026-08-05' THEN 'future_date' END AS flaw
FROM (
    SELECT seq, batch_date, order_id, seller_id, customer_id, product_id, order_date,
           try_cast(trunc(try_cast(quantity AS DOUBLE)) AS INTEGER) AS quantity,
           try_cast(amount AS DECIMAL(12, 2)) AS total_amount,
           status,
           try_cast(amount AS DOUBLE) < 0 AS negative
    FROM $order_record_values
)
