-- uses: monthly_features
SELECT store_nbr, family, month_count,
       CASE WHEN abs(COLUMNS('^(r_.*)$')) < 1e-9 THEN 0
            WHEN isfinite(COLUMNS('^(r_.*)$')) THEN COLUMNS('^(r_.*)$') END AS "\1"
FROM (
    SELECT store_nbr, family, count(*) AS month_count,
           corr(sales, oil_price) AS r_oil,
           corr(sales, holiday_count) AS r_holidays,
           corr(sales, transactions) AS r_transactions
    FROM monthly_features
    WHERE store_nbr IS NOT NULL AND family IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
)
