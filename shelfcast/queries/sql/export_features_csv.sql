-- uses: monthly_features
SELECT position, * EXCLUDE (position) REPLACE (
    nullif(family, '') AS family, nullif(city, '') AS city,
    nullif(state, '') AS state, nullif(store_type, '') AS store_type
)
FROM (
    SELECT *, row_number() OVER (ORDER BY store_nbr, family, month) AS position
    FROM monthly_features
)
