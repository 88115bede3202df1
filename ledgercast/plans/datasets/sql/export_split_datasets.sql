-- uses: outflow_labels, feature_values, chronological_split
WITH incomplete AS (
    SELECT DISTINCT account_id, reference_month AS event_timestamp, TRUE AS lacks_a_feature
    FROM feature_values WHERE value IS NULL
)
SELECT split, min(event_timestamp) AS first_month, max(event_timestamp) AS last_month, count(*) AS row_count,
       count(DISTINCT account_id) AS accounts, avg(next_month_outflow) AS mean_target,
       count(lacks_a_feature) AS incomplete_rows,
       first_month || '..' || last_month || ' (' || count(*) || ' linhas)' AS window_text
FROM outflow_labels JOIN chronological_split USING (event_timestamp) LEFT JOIN incomplete USING (account_id, event_timestamp)
WHERE split <> 'folga'
GROUP BY split
