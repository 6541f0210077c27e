-- uses: model_rows
SELECT (row_number() OVER (ORDER BY store_nbr, family, month))::INT AS position,
       month, sales, sales_lag_1, sales_lag_3, sales_lag_6, sales_lag_12,
       sales_roll_3, sales_roll_6, month_of_year, year(month)::INT AS year,
       holiday_count, oil_price
FROM model_rows
QUALIFY position <= 10
