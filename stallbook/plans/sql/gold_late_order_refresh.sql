WITH old_rows AS $judged_sale_days,
merged AS $silver_orders_upsert,
new_rows AS (WITH silver_orders AS (SELECT * FROM merged) SELECT * FROM $judged_sale_days)
SELECT seller_id, order_date,
       CASE WHEN a.value IS NULL THEN 'added' WHEN b.value IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.value, b.expected_value, b.threshold, b.is_anomaly, a.is_anomaly AS was_anomaly
FROM old_rows a FULL JOIN new_rows b USING (seller_id, order_date)
WHERE (a.value, a.expected_value, a.threshold, a.is_anomaly)
      IS DISTINCT FROM (b.value, b.expected_value, b.threshold, b.is_anomaly)
