SELECT customer_id, metric || '_outlier' AS anomaly_type, value AS metric_value, upper_fence AS threshold_value
FROM $customer_metric_values JOIN $profile_quartiles USING (metric)
WHERE metric IN ('total_spend', 'avg_order_value') AND value > upper_fence
