-- uses: outflow_labels, model_features
SELECT l.account_id, event_timestamp, f.* EXCLUDE (account_id, reference_month), next_month_outflow
FROM outflow_labels l ASOF JOIN model_features f ON f.account_id = l.account_id AND event_timestamp >= reference_month
