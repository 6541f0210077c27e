-- uses: monthly_grid, monthly_oil
SELECT store_nbr, family, month, sales_filled AS sales,
       coalesce(last_value(oil_price IGNORE NULLS) OVER series,
                first_value(oil_price IGNORE NULLS) OVER later) AS oil_price,
       lag(sales_filled, 1) OVER series AS sales_lag_1,
       lag(sales_filled, 2) OVER series AS sales_lag_2,
       lag(sales_filled, 3) OVER series AS sales_lag_3,
       lag(sales_filled, 6) OVER series AS sales_lag_6,
       lag(sales_filled, 12) OVER series AS sales_lag_12,
       CASE WHEN count(*) OVER three = 3 THEN avg(sales_filled) OVER three END AS sales_roll_3,
       CASE WHEN count(*) OVER six = 6 THEN avg(sales_filled) OVER six END AS sales_roll_6
FROM monthly_grid
LEFT JOIN monthly_oil USING (month)
WINDOW series AS (PARTITION BY store_nbr, family ORDER BY month),
       three AS (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       six AS (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
       later AS (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
