WITH keyed AS (
    SELECT 'daily_sales' AS table_name, @day(date) AS day, store_nbr, family,
           to_json(daily_sales)::VARCHAR AS whole
    FROM daily_sales
    WHERE day IS NOT NULL AND store_nbr IS NOT NULL AND family IS NOT NULL
    UNION ALL
    SELECT 'daily_transactions', @day(date) AS day, store_nbr, NULL,
           to_json(daily_transactions)::VARCHAR
    FROM daily_transactions
    WHERE day IS NOT NULL AND store_nbr IS NOT NULL
    UNION ALL
    SELECT 'oil_quotes', @day(date) AS day, NULL, NULL, to_json(oil_quotes)::VARCHAR
    FROM oil_quotes
    WHERE day IS NOT NULL
    UNION ALL
    SELECT 'stores', NULL, store_nbr, NULL, to_json(stores)::VARCHAR
    FROM stores
    WHERE store_nbr IS NOT NULL
)
SELECT table_name, day AS date, store_nbr, family,
       count(*) AS row_count, count(DISTINCT whole) AS versions
FROM keyed
GROUP BY ALL
HAVING count(*) > 1
