WITH measured AS (
    SELECT customer_id, unnest(['total_spend_outlier', 'avg_order_value_outlier']) AS anomaly_type,
           unnest([total_spend::DOUBLE, avg_order_value]) AS metric_value
    FROM $invoice_customer_table
), fences AS (
    SELECT anomaly_type, quantile_cont(metric_value, [0.25, 0.75]) AS q, q[2] + 1.5 * (q[2] - q[1]) AS threshold_value
    FROM measured
    GROUP BY anomaly_type
)
SELECT customer_id, anomaly_type, metric_value, threshold_value
FROM measured JOIN fences USING (anomaly_type)
WHERE metric_value > threshold_value
UNION ALL
SELECT customer_id, 'negative_quantity', sum(quantity)::DOUBLE, 0
FROM invoice_lines
WHERE quantity < 0
GROUP BY customer_id
