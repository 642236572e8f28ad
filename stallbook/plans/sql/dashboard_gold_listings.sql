SELECT 'kpi_country' AS listing, country AS item,
       row_number() OVER (ORDER BY total_revenue DESC, country)::INTEGER AS position, n_customers, total_revenue
FROM $kpi_country_sellers
UNION ALL
SELECT 'kpi_monthly', year_month, row_number() OVER (ORDER BY year_month)::INTEGER, n_customers, total_revenue
FROM $kpi_monthly
