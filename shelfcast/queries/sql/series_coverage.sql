-- uses: series_months
SELECT store_nbr, family, min(month) AS first_month, max(month) AS last_month,
       count(*)::INT AS observed_months,
       (datediff('month', first_month, last_month) + 1 - count(*))::INT AS missing_months,
       coalesce(max(datediff('month', previous, month) - 1), 0)::INT AS longest_gap,
       (count(*) FILTER (sales = 0))::INT AS zero_months,
       (count(*) FILTER (datediff('month', twelfth, month) > 12))::INT AS shifted_lags,
       datediff('month', last_month, max(latest))::INT AS months_behind
FROM (
    SELECT *, lag(month) OVER series AS previous, lag(month, 12) OVER series AS twelfth,
           max(month) OVER () AS latest
    FROM series_months
    WINDOW series AS (PARTITION BY store_nbr, family ORDER BY month)
)
GROUP BY store_nbr, family
