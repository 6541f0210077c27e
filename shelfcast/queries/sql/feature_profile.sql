-- uses: monthly_features
SELECT unnest([
           'store_nbr', 'family', 'month', 'sales', 'city', 'state', 'store_type', 'cluster',
           'oil_price', 'holiday_count', 'transactions', 'month_of_year', 'year', 'sales_lag_1',
           'sales_lag_2', 'sales_lag_3', 'sales_lag_6', 'sales_lag_12',
           'sales_roll_3', 'sales_roll_6'
       ]) AS column_name,
       generate_subscripts(filled, 1)::INT AS position,
       row_count,
       row_count - unnest(filled) AS null_count
FROM (
    SELECT row_count, [*COLUMNS(* EXCLUDE row_count)] AS filled
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM monthly_features)
)
