SELECT study, trial, rmse, min(rmse) OVER so_far AS best_rmse,
       rmse IS NOT NULL AND rmse < coalesce(min(rmse) OVER earlier, 'inf') AS improved
FROM (SELECT study, trial, CASE WHEN isfinite(rmse) THEN rmse END AS rmse FROM tuning_trials)
WINDOW so_far AS (PARTITION BY study ORDER BY trial),
       earlier AS (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
