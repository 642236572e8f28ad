WITH closes AS (SELECT max(order_date) AS day FROM silver_orders GROUP BY date_trunc('month', order_date)),
snapshots AS (SELECT customer_id AS id, unnest((SELECT list(day) FROM closes)) AS day FROM silver_customers),
totals AS (
    SELECT strftime(day, '%Y-%m') AS year_month, id AS customer_id,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS total_spend, count(order_id) AS purchase_frequency,
           coalesce(day - max(order_date), 0)::INTEGER AS recency
    FROM snapshots LEFT JOIN silver_orders orders ON orders.customer_id = id AND order_date <= day
    GROUP BY day, id
)
SELECT *,
       (total_spend::DOUBLE > median(total_spend::DOUBLE) OVER (PARTITION BY year_month))::INTEGER
           AS high_value_customer
FROM totals
