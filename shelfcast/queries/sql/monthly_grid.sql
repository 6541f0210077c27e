-- uses: series_months
WITH spine AS (
    SELECT store_nbr, family,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM series_months
    GROUP BY store_nbr, family
)
SELECT store_nbr, family, month, sales IS NOT NULL AS observed, sales,
       coalesce(sales, 0) AS sales_filled
FROM spine
LEFT JOIN series_months USING (store_nbr, family, month)
