-- uses: requested_ids, gold_account, monthly_features
SELECT account_id, requests, district_name, owner_gender, has_card, reference_month AS features_as_of,
       closing_balance, outflow_amount, outflow_3m_avg
FROM (SELECT account_id, count(DISTINCT request_id) AS requests FROM requested_ids WHERE account_id <> '' GROUP BY ALL)
LEFT JOIN gold_account USING (account_id)
LEFT JOIN (
    FROM monthly_features QUALIFY reference_month = max(reference_month) OVER (PARTITION BY account_id)
) USING (account_id)
