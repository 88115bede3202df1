-- uses: validate_predict_requests, monthly_history, outflow_labels, chronological_split
WITH asked AS (
    SELECT request_id, coalesce(month, DATE '9999-12-31') AS month,
           generate_subscripts(account_ids, 1) AS position, unnest(account_ids) AS account_id
    FROM validate_predict_requests
)
SELECT request_id, position, a.account_id, reference_month IS NOT NULL AS found, reference_month AS features_as_of,
       last_day(reference_month + 1) AS target_month, outflow_3m_avg AS baseline,
       IF(baseline < 0, 0, 0.9 * baseline) AS predicted, next_month_outflow AS actual,
       round(predicted - actual, 6) AS error, split
FROM asked a
ASOF LEFT JOIN monthly_history h ON h.account_id = a.account_id AND a.month >= h.reference_month
LEFT JOIN outflow_labels l ON l.account_id = a.account_id AND l.event_timestamp = reference_month
LEFT JOIN chronological_split s ON s.event_timestamp = reference_month
