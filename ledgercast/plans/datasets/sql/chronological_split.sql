-- uses: outflow_labels
WITH months AS (
    SELECT event_timestamp, count(*) AS row_count,
           sum(count(*)) OVER (ORDER BY event_timestamp) / sum(count(*)) OVER () AS cumulative_share
    FROM outflow_labels GROUP BY event_timestamp
)
SELECT *,
       CASE
           WHEN cumulative_share <= 0.7 THEN 'treino'
           WHEN lag(cumulative_share) OVER by_month <= 0.7 THEN 'folga'
           WHEN cumulative_share < 0.9 THEN 'validacao'
           WHEN lag(cumulative_share) OVER by_month < 0.9 THEN 'folga'
           ELSE 'teste'
       END AS split
FROM months
WINDOW by_month AS (ORDER BY event_timestamp)
