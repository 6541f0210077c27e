-- uses: naive_holdout
SELECT 'naive_lag12' AS model, max(cutoff) AS cutoff, count(miss) AS scored_rows,
       count(*) - count(miss) AS skipped_rows, sqrt(avg(miss * miss)) AS rmse
FROM naive_holdout
