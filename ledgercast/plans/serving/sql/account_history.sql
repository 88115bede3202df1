-- uses: distinct_requests, monthly_features, outflow_labels
WITH asked AS (
    SELECT request_id, account_ids[1] AS account_id, last_day(reference_month) AS last_month,
           last_day(reference_month - to_months(unnest(range(coalesce(history_months, 12))))) AS month
    FROM distinct_requests
    WHERE path = '/api/accounts/{account_id}/history' AND coalesce(history_months, 12) BETWEEN 1 AND 36
      AND account_ids[1] IN (SELECT account_id FROM outflow_labels)
)
SELECT request_id, month, a.account_id, reference_month AS features_as_of, inflow_amount, outflow_amount,
       closing_balance, next_month_outflow AS actual
FROM asked a
ASOF JOIN monthly_features m ON m.account_id = a.account_id AND month >= reference_month
LEFT JOIN outflow_labels l ON l.account_id = a.account_id AND event_timestamp = last_month
