-- uses: model_rows, positional_split
WITH predicted AS (
    SELECT model_rows.*, (sales_lag_1 + sales_lag_12 + sales_roll_3) / 3 AS ensemble
    FROM model_rows
    JOIN positional_split USING (store_nbr, family, month)
    WHERE split = 'validation'
), errors AS (
    SELECT model, count(*) AS scored_rows, sqrt(avg(pow(sales - prediction, 2))) AS rmse
    FROM predicted
    UNPIVOT (prediction FOR model IN (
        sales_lag_1, sales_lag_2, sales_lag_3, sales_lag_6, sales_lag_12,
        sales_roll_3, sales_roll_6, ensemble
    ))
    GROUP BY model
)
SELECT *, (row_number() OVER (ORDER BY rmse, model))::INT AS rank
FROM errors
