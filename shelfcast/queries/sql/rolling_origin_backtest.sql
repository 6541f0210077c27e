-- uses: monthly_grid
WITH origins AS (
    SELECT store_nbr, family, month AS cutoff, sales_filled AS last_value, mean_3,
           unnest([1, 2, 3, 4, 5, 6]) AS horizon
    FROM (
        SELECT *, avg(sales_filled) OVER (
            PARTITION BY store_nbr, family ORDER BY month ROWS 2 PRECEDING
        ) AS mean_3
        FROM monthly_grid
    )
), predicted AS (
    SELECT cutoff, horizon, target.sales, last_value, mean_3, before.sales_filled AS seasonal_naive
    FROM origins o
    JOIN monthly_grid target ON target.store_nbr = o.store_nbr AND target.family = o.family
        AND target.month = cutoff + to_months(horizon)
    JOIN monthly_grid before ON before.store_nbr = o.store_nbr AND before.family = o.family
        AND before.month = cutoff + to_months(horizon - 12)
    WHERE target.observed
)
SELECT model, cutoff, horizon, count(*) AS scored_rows,
       sqrt(avg(pow(sales - prediction, 2))) AS rmse
FROM predicted
UNPIVOT (prediction FOR model IN (last_value, mean_3, seasonal_naive))
GROUP BY ALL
