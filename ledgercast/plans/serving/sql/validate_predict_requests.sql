-- uses: distinct_requests, requested_ids, outflow_labels
WITH lists AS (
    SELECT request_id, list(account_id ORDER BY place) AS cleaned, bool_or(coalesce(account_id, '') = '') AS has_blank
    FROM (SELECT request_id, account_id, min(place) AS place FROM requested_ids GROUP BY ALL)
    GROUP BY ALL
),
judged AS (
    SELECT request_id, last_day(reference_month) AS month, IF(month IS NULL, 'online', 'historico') AS mode, cleaned,
           CASE
               WHEN cleaned IS NULL THEN 'empty'
               WHEN has_blank THEN 'blank_id'
               WHEN len(cleaned) > 100 THEN 'too_many'
               WHEN month NOT IN (SELECT event_timestamp FROM outflow_labels) THEN 'unknown_month'
               ELSE 'ok'
           END AS verdict
    FROM distinct_requests LEFT JOIN lists USING (request_id)
    WHERE path = '/predict'
)
SELECT * EXCLUDE (cleaned), IF(verdict = 'ok', cleaned, NULL) AS account_ids FROM judged
