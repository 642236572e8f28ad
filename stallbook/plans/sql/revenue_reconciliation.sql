SELECT year_month,
       sum(total_amount)::DECIMAL(18, 2) AS all_revenue,
       sum(if(status = 'completed', total_amount, 0))::DECIMAL(18, 2) AS completed_revenue,
       sum(if(cancelled, total_amount, 0))::DECIMAL(18, 2) AS cancelled_revenue,
       sum(if(cancelled OR status = 'completed', 0, total_amount))::DECIMAL(18, 2) AS other_revenue,
       sum(if(country IS NULL, total_amount, 0))::DECIMAL(18, 2) AS no_country_revenue
FROM $categorised_orders LEFT JOIN silver_sellers USING (seller_id)
GROUP BY year_month
