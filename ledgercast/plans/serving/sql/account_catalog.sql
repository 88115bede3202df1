-- uses: gold_account, outflow_labels
SELECT account_id, row_number() OVER (ORDER BY account_id::BIGINT, account_id) AS position, district_name,
       district_region AS region, owner_gender, account_frequency AS frequency, has_loan, has_card, dependent_count,
       (SELECT min(event_timestamp) FROM outflow_labels l WHERE l.account_id = ids.account_id) AS first_month,
       (SELECT max(event_timestamp) FROM outflow_labels l WHERE l.account_id = ids.account_id) AS last_month
FROM (SELECT account_id FROM gold_account UNION SELECT account_id FROM outflow_labels) ids
LEFT JOIN gold_account USING (account_id)
