-- uses: series_months
SELECT store_nbr, family, (last_month + INTERVAL 1 MONTH)::DATE AS month,
       len(recent)::INT AS month_count,
       recent[1] AS sales_lag_1, recent[2] AS sales_lag_2, recent[3] AS sales_lag_3,
       recent[6] AS sales_lag_6, recent[12] AS sales_lag_12,
       CASE WHEN len(recent) >= 3 THEN list_avg(recent[1:3]) END AS sales_roll_3,
       CASE WHEN len(recent) >= 6 THEN list_avg(recent[1:6]) END AS sales_roll_6
FROM (
    SELECT store_nbr, family, max(month) AS last_month, list(sales ORDER BY month DESC) AS recent
    FROM series_months
    GROUP BY ALL
)
