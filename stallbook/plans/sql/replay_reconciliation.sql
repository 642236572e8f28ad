WITH sent AS (SELECT * EXCLUDE (batch_date) FROM $orders_reference_check WHERE batch_date = order_date),
pairs AS (
    SELECT coalesce(held.order_date, sent.order_date) AS order_date, held IS NOT DISTINCT FROM sent AS same,
           held.total_amount AS held_amount, sent.total_amount AS sent_amount
    FROM silver_orders held FULL JOIN sent ON held.order_date = sent.order_date AND held.order_id = sent.order_id
)
SELECT order_date,
       count(*) FILTER (same) AS n_same,
       count(held_amount + sent_amount) FILTER (NOT same) AS n_changed,
       count(*) FILTER (sent_amount IS NULL) AS n_only_stored,
       count(*) FILTER (held_amount IS NULL) AS n_only_sent,
       (coalesce(sum(sent_amount), 0) - coalesce(sum(held_amount), 0))::DECIMAL(18, 2) AS amount_difference
FROM pairs
WHERE order_date IN (SELECT batch_date FROM raw_orders INTERSECT SELECT order_date FROM silver_orders)
GROUP BY order_date
