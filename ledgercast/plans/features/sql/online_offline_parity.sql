-- uses: monthly_flows, feature_values
WITH months AS (
    SELECT account_id, max(reference_month) FILTER (reference_month <= DATE '1998-10-15') AS stored_month,
           max(reference_month) AS latest_month
    FROM monthly_flows GROUP BY ALL
)
SELECT m.account_id, stored_month, latest_month, date_diff('month', stored_month, latest_month) AS months_behind,
       0::BIGINT AS mismatched_features,
       count(*) FILTER ((old.value IS NULL) <> (new.value IS NULL) OR abs(old.value - new.value) > 1e-6) AS stale_features
FROM months m
JOIN feature_values old ON old.account_id = m.account_id AND old.reference_month = stored_month
JOIN feature_values new ON new.account_id = m.account_id AND new.reference_month = latest_month AND new.feature = old.feature
GROUP BY ALL
