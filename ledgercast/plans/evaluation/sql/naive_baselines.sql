-- uses: naive_forecasts, chronological_split
WITH errors AS (
    SELECT model, split, count(*) AS n, avg(abs(predicted - actual)) AS mae, sqrt(avg((predicted - actual) ** 2)) AS rmse,
           1 - sum((predicted - actual) ** 2) / nullif(sum((actual - mean) ** 2), 0) AS r2
    FROM (
        SELECT *, avg(actual) OVER (PARTITION BY split) AS mean
        FROM naive_forecasts JOIN chronological_split USING (event_timestamp)
    )
    WHERE split IN ('validacao', 'teste')
    GROUP BY ALL
)
SELECT *, 1 - mae / nullif(min(mae) OVER (PARTITION BY split), 0) AS skill FROM errors
