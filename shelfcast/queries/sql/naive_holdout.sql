-- uses: monthly_features
SELECT *, (max(month) OVER () - INTERVAL 6 MONTH)::DATE AS cutoff, sales - sales_lag_12 AS miss
FROM monthly_features
QUALIFY month > cutoff
