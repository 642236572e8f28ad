-- The Mann-Whitney form of the AUC, from the mid-ranks of the cases.
WITH predictors AS (
    SELECT unnest(['purchase_frequency', 'recency', 'tenure', 'unique_products', 'avg_quantity_per_order']) AS metric
), ranked AS (
    SELECT metric, value, high_value_customer = 1 AS is_case,
           rank() OVER (PARTITION BY metric ORDER BY value) + (count(*) OVER (PARTITION BY metric, value) - 1) / 2
               AS mid_rank
    FROM $customer_metric_values
), sums AS (
    SELECT metric, count(*) FILTER (is_case) AS cases, count(*) FILTER (NOT is_case) AS controls,
           median(value) FILTER (is_case) >= median(value) FILTER (NOT is_case) AS higher,
           (sum(mid_rank) FILTER (is_case) - cases * (cases + 1) / 2) / nullif(cases * controls, 0) AS wins
    FROM predictors LEFT JOIN ranked USING (metric)
    GROUP BY metric
)
SELECT metric AS predictor, cases AS n_cases, controls AS n_controls,
       CASE WHEN higher THEN 'higher' WHEN NOT higher THEN 'lower' END AS direction, if(higher, wins, 1 - wins) AS auc
FROM sums
