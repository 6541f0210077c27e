-- uses: monthly_features, active_holidays
WITH trading AS (
    SELECT DISTINCT store_nbr, month,
           lower(trim(city, ' ')) AS city, lower(trim(state, ' ')) AS state
    FROM monthly_features
    WHERE store_nbr IS NOT NULL AND month IS NOT NULL
), days AS (
    SELECT date, lower(trim(locale, ' ')) AS locale, lower(trim(locale_name, ' ')) AS place
    FROM active_holidays
), matched AS (
    SELECT store_nbr, month, date,
           locale = 'national' AS is_national,
           locale = 'regional' AND place = state AS is_regional,
           locale = 'local' AND place = city AS is_local
    FROM trading
    LEFT JOIN days ON date_trunc('month', date) = month
)
SELECT store_nbr, month,
       count(*) FILTER (is_national) AS national_count,
       count(*) FILTER (is_regional) AS regional_count,
       count(*) FILTER (is_local) AS local_count,
       count(DISTINCT date) FILTER (is_national OR is_regional OR is_local) AS holiday_days
FROM matched
GROUP BY store_nbr, month
