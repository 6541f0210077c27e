-- uses: model_rows
SELECT store_nbr, family, month, sales,
       coalesce(
           (COLUMNS('^(oil_.*|holiday_.*|month_.*|sales_.*)$')
               - min(COLUMNS('^(oil_.*|holiday_.*|month_.*|sales_.*)$')) OVER ())
           / nullif(max(COLUMNS('^(oil_.*|holiday_.*|month_.*|sales_.*)$')) OVER ()
               - min(COLUMNS('^(oil_.*|holiday_.*|month_.*|sales_.*)$')) OVER (), 0),
           0
       ) AS "\1"
FROM model_rows
