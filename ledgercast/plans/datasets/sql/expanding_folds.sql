-- uses: fold_months, outflow_labels
SELECT fold, role, min(event_timestamp) AS first_month, max(event_timestamp) AS last_month,
       count(DISTINCT event_timestamp) AS months, count(*) AS row_count, count(DISTINCT account_id) AS accounts
FROM fold_months JOIN outflow_labels USING (event_timestamp)
GROUP BY ALL
