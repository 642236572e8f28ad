WITH vals AS (
    SELECT metric, log10(value) AS size
    FROM $customer_metric_values
    WHERE metric IN ('total_spend', 'avg_order_value') AND value > 0
), ranges AS (SELECT metric, min(size) AS lo, max(size) AS hi FROM vals GROUP BY metric),
placed AS (
    SELECT metric, size, if(hi = lo, 0, round((size - lo) * 49 / (hi - lo))) AS bin FROM vals JOIN ranges USING (metric)
)
SELECT metric, bin::INTEGER AS bin, pow(10, lo + bin * (hi - lo) / 49) AS bin_center, count(size) AS n_customers
FROM (SELECT *, unnest(range(50)) AS bin FROM ranges) LEFT JOIN placed USING (metric, bin)
GROUP BY metric, bin, lo, hi
