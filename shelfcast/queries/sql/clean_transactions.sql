SELECT *
FROM (
    SELECT @day(date) AS date, store_nbr, @whole(transactions) AS transactions
    FROM daily_transactions
)
WHERE transactions IS NOT NULL
