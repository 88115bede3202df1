-- uses: damped_mean_errors
SELECT count(*) AS n,
       avg(model_error) AS model_mae, sqrt(avg(model_error ** 2)) AS model_rmse,
       1 - sum(model_error ** 2) / nullif(sum(deviation ** 2), 0) AS model_r2,
       avg(baseline_error) AS baseline_mae, sqrt(avg(baseline_error ** 2)) AS baseline_rmse,
       1 - sum(baseline_error ** 2) / nullif(sum(deviation ** 2), 0) AS baseline_r2,
       1 - model_mae / nullif(baseline_mae, 0) AS skill,
       count(*) FILTER (model_error <= baseline_error - 1e-6) / n AS win_rate,
       count(*) FILTER (model_error < 0.2 * actual + 1e-6) / n AS within_20_model,
       count(*) FILTER (baseline_error < 0.2 * actual + 1e-6) / n AS within_20_baseline,
       quantile_cont(actual, 0.99) AS actual_p99
FROM (SELECT *, actual - avg(actual) OVER () AS deviation FROM damped_mean_errors)
