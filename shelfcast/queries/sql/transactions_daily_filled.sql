-- uses: clean_transactions
WITH known AS (
    SELECT store_nbr, date, sum(transactions)::DOUBLE AS n
    FROM clean_transactions
    WHERE date IS NOT NULL AND store_nbr IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT store_nbr, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM known
    GROUP BY store_nbr
)
SELECT days.*,
       CASE WHEN a.date = b.date THEN a.n
            ELSE a.n + (b.n - a.n) * (days.date - a.date) / (b.date - a.date) END AS transactions,
       a.date < b.date AS filled
FROM days
ASOF JOIN known a ON days.store_nbr = a.store_nbr AND days.date >= a.date
ASOF JOIN known b ON days.store_nbr = b.store_nbr AND days.date <= b.date
