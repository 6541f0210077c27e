-- uses: active_holidays
SELECT date_trunc('month', date)::DATE AS month, count(*) AS holiday_count
FROM active_holidays
GROUP BY ALL
