-- The test rows with the absolute errors of the baseline and of nine tenths of it.
-- uses: training_dataset, chronological_split
SELECT event_timestamp, next_month_outflow AS actual,
       abs(greatest(0.9 * outflow_3m_avg, 0) - actual) AS model_error, abs(outflow_3m_avg - actual) AS baseline_error
FROM training_dataset JOIN chronological_split USING (event_timestamp)
WHERE split = 'teste'
