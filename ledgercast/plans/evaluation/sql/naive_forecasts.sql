-- uses: training_dataset
SELECT 'naive_persistencia' AS model, event_timestamp, next_month_outflow AS actual, outflow_amount AS predicted
FROM training_dataset
UNION ALL
SELECT 'naive_media_3m', event_timestamp, next_month_outflow, outflow_3m_avg FROM training_dataset
