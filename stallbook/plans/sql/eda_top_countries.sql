SELECT country, sum(total_spend)::DECIMAL(18, 2) AS total_revenue,
       rank() OVER (ORDER BY total_revenue DESC)::INTEGER AS rank
FROM $customer_profile
GROUP BY country
QUALIFY rank <= 10
