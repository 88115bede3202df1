-- uses: requested_ids, gold_account, monthly_features
SELECT e.account_id, event_timestamp, district_region, owner_gender, dependent_count, m.reference_month AS features_as_of,
       closing_balance, outflow_amount, avg_transaction_amount, outflow_3m_avg, outflow_mom_change
FROM (SELECT DISTINCT account_id, reference_month AS event_timestamp FROM requested_ids) e
LEFT JOIN gold_account s ON s.account_id = e.account_id AND account_open_date <= event_timestamp
ASOF LEFT JOIN monthly_features m ON m.account_id = e.account_id AND event_timestamp >= m.reference_month
WHERE s.account_id IS NOT NULL OR m.account_id IS NOT NULL
