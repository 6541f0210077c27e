-- uses: series_months
SELECT store_nbr, family, month AS ds, 0 AS horizon, sales AS y
FROM series_months
UNION ALL
SELECT store_nbr, family, (last_month + to_months(horizon))::DATE, horizon, NULL
FROM (
    SELECT store_nbr, family, max(month) AS last_month, unnest([1, 2, 3, 4, 5, 6]) AS horizon
    FROM series_months
    GROUP BY store_nbr, family
)
