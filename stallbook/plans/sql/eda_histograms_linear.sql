WITH vals AS (SELECT * FROM $customer_metric_values WHERE metric IN ('purchase_frequency', 'recency', 'tenure')),
ranges AS (SELECT metric, min(value) AS lo, max(value) AS hi FROM vals GROUP BY metric),
placed AS (
    SELECT metric, value, if(hi = lo, 0, round((value - lo) * 29 / (hi - lo))) AS bin
    FROM vals JOIN ranges USING (metric)
)
SELECT metric, bin::INTEGER AS bin, lo + bin * (hi - lo) / 29 AS bin_center, count(value) AS n_customers
FROM (SELECT *, unnest(range(30)) AS bin FROM ranges) LEFT JOIN placed USING (metric, bin)
GROUP BY metric, bin, lo, hi
