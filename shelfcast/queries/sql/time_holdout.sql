-- uses: monthly_sales
SELECT *, CASE WHEN month > cutoff THEN 'validation' ELSE 'train' END AS split
FROM (SELECT *, (max(month) OVER () - INTERVAL 6 MONTH)::DATE AS cutoff FROM monthly_sales)
WHERE month IS NOT NULL
