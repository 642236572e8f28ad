SELECT *, if(sum(revenue) OVER () > 0, 100 * revenue / sum(revenue) OVER (), 0) AS percentage
FROM (
    SELECT coalesce(category, 'Autres') AS category, sum(total_amount)::DECIMAL(18, 2) AS revenue
    FROM $categorised_orders
    GROUP BY 1
)
