WITH fits AS (
    SELECT day, count(quantity) AS n, n > 2 AND min(quantity) < max(quantity) AS fits,
           min(total_amount) < max(total_amount) AS varies,
           regr_intercept(total_amount, quantity) AS a, regr_slope(total_amount, quantity) AS b,
           regr_r2(total_amount, quantity) AS r2,
           regr_syy(total_amount, quantity) / regr_sxx(total_amount, quantity) AS ratio
    FROM $order_calendar LEFT JOIN (SELECT * FROM silver_orders WHERE status = 'completed') ON order_date <= day
    GROUP BY day
)
SELECT day AS analysis_date, n AS n_obs, if(fits, a, NULL) AS intercept, if(fits, b, NULL) AS slope,
       if(fits, sqrt(greatest(ratio * (1 - r2) / (n - 2), 0)), NULL) AS slope_std_error,
       if(fits AND varies, r2, NULL) AS r_squared
FROM fits
