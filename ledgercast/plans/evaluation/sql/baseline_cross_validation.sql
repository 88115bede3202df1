-- uses: naive_forecasts, fold_months
SELECT model, fold, count(*) AS n, avg(abs(predicted - actual)) AS mae, avg(mae) OVER (PARTITION BY model) AS cv_mae
FROM naive_forecasts JOIN fold_months USING (event_timestamp)
WHERE role = 'val'
GROUP BY model, fold
