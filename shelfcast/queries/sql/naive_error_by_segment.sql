-- uses: naive_holdout
SELECT level, segment, count(miss) AS scored_rows, count(*) - count(miss) AS skipped_rows,
       sqrt(avg(miss * miss)) AS rmse, avg(sales) FILTER (miss IS NOT NULL) AS mean_sales
FROM (
    SELECT sales, miss,
           unnest(['store_nbr', 'family', 'state', 'store_type', 'cluster']) AS level,
           unnest([store_nbr::VARCHAR, family, state, store_type, cluster::VARCHAR]) AS segment
    FROM naive_holdout
)
GROUP BY level, segment
