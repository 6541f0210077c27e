-- uses: series_months
SELECT family, month, count(miss) AS scored_rows, count(*) - count(miss) AS skipped_rows,
       sqrt(avg(miss * miss)) AS rmse
FROM (
    SELECT *, sales - lag(sales, 12) OVER (PARTITION BY store_nbr, family ORDER BY month) AS miss
    FROM series_months
)
GROUP BY family, month
