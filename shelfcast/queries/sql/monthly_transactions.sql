-- uses: clean_transactions
SELECT store_nbr, date_trunc('month', date)::DATE AS month,
       sum(transactions)::BIGINT AS transactions
FROM clean_transactions
GROUP BY ALL
