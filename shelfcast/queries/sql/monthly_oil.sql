-- uses: oil_daily
SELECT date_trunc('month', date)::DATE AS month, avg(oil_price) AS oil_price, count(*) AS day_count
FROM oil_daily
GROUP BY ALL
