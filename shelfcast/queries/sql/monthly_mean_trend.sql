-- uses: model_rows
SELECT month, count(*) AS row_count, avg(sales) AS mean_sales,
       mean_sales - 1.96 * sqrt(var_pop(sales) / row_count) AS ci_low,
       mean_sales + 1.96 * sqrt(var_pop(sales) / row_count) AS ci_high
FROM model_rows
GROUP BY month
