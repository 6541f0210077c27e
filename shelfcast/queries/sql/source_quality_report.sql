WITH listed AS (
    SELECT store_nbr FROM stores WHERE store_nbr IS NOT NULL
), counts AS (
    SELECT 'daily_sales' AS table_name, count(*) AS total_rows,
           count(*) - count(@day(date)) AS bad_date,
           count(*) - count(@number(sales)) AS bad_amount,
           count(*) FILTER (@number(sales) < 0) AS negative_amount,
           count(*) - count(*) FILTER (store_nbr IN (FROM listed)) AS unknown_store,
           count(*) - count(family) AS no_family
    FROM daily_sales
    UNION ALL BY NAME
    SELECT 'daily_transactions' AS table_name, count(*) AS total_rows,
           count(*) - count(@day(date)) AS bad_date,
           count(*) - count(@number(transactions)) AS bad_amount,
           count(*) FILTER (@number(transactions) < 0) AS negative_amount,
           count(*) - count(*) FILTER (store_nbr IN (FROM listed)) AS unknown_store
    FROM daily_transactions
    UNION ALL BY NAME
    SELECT 'oil_quotes' AS table_name, count(*) AS total_rows,
           count(*) - count(@day(date)) AS bad_date,
           count(*) - count(@number(dcoilwtico)) AS bad_amount
    FROM oil_quotes
    UNION ALL BY NAME
    SELECT 'holiday_events' AS table_name, count(*) AS total_rows,
           count(*) - count(@day(date)) AS bad_date
    FROM holiday_events
    UNION ALL BY NAME
    SELECT 'stores' AS table_name, count(*) AS total_rows,
           count(*) - count(store_nbr) AS no_store,
           count(*) - count(city || state || type || (@number(cluster))::VARCHAR) AS incomplete
    FROM stores
)
SELECT table_name, check_name, failed_rows, total_rows
FROM counts
UNPIVOT (failed_rows FOR check_name IN (
    bad_date, bad_amount, negative_amount, unknown_store, no_family, no_store, incomplete
))
