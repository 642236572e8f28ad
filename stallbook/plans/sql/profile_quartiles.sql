WITH metrics AS (
    SELECT unnest(['total_spend', 'purchase_frequency', 'avg_order_value', 'unique_products', 'recency', 'tenure',
                   'total_quantity']) AS metric
)
SELECT metric, count(value) AS n_values, min(value) AS minimum, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS maximum,
       q3 + 1.5 * (q3 - q1) AS upper_fence
FROM metrics LEFT JOIN $customer_metric_values USING (metric)
GROUP BY metric
