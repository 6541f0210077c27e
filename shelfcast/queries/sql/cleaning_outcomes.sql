SELECT date_trunc('month', @day(date))::DATE AS month,
       CASE WHEN daily_sales.sales IS NULL THEN 'missing'
            WHEN amount IS NULL THEN 'unreadable'
            WHEN amount < 0 THEN 'negative'
            ELSE 'clean' END AS outcome,
       count(*) AS row_count, sum(amount) AS sales
FROM (SELECT *, @number(sales) AS amount FROM daily_sales) AS daily_sales
GROUP BY 1, 2
