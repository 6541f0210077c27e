-- uses: model_rows
SELECT *, CASE WHEN position <= count(*) OVER () * 4 // 5
               THEN 'train' ELSE 'validation' END AS split
FROM (
    SELECT store_nbr, family, month, sales,
           row_number() OVER (ORDER BY store_nbr, family, month) AS position
    FROM model_rows
)
