-- uses: clean_oil
WITH known AS (
    SELECT date, avg(oil_price) AS price
    FROM clean_oil
    WHERE date IS NOT NULL AND oil_price IS NOT NULL
    GROUP BY date
), days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM clean_oil
)
SELECT days.date,
       CASE WHEN a.date < b.date
            THEN a.price + (b.price - a.price) * (days.date - a.date) / (b.date - a.date)
            ELSE coalesce(a.price, b.price) END AS oil_price
FROM days
ASOF LEFT JOIN known a ON days.date >= a.date
ASOF LEFT JOIN known b ON days.date <= b.date
