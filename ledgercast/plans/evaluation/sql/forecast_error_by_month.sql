-- uses: damped_mean_errors
SELECT event_timestamp, count(*) AS n, avg(model_error) AS model_mae, avg(baseline_error) AS baseline_mae
FROM damped_mean_errors
GROUP BY ALL
