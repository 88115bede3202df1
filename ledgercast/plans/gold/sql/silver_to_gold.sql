-- uses: sound_accounts, gold_account, monthly_features
SELECT account_id, account_open_date, owner_client_id, count(reference_month) AS months,
       count(*) FILTER (m.transaction_count = 0) AS idle_months,
       min(reference_month) AS first_month, max(reference_month) AS last_month,
       coalesce(sum(m.transaction_count), 0)::BIGINT AS transaction_count,
       coalesce(sum(m.inflow_amount), 0) AS inflow_amount, coalesce(sum(m.outflow_amount), 0) AS outflow_amount,
       last(m.closing_balance ORDER BY reference_month) AS closing_balance,
       last(m.outflow_3m_avg ORDER BY reference_month) AS outflow_3m_avg
FROM sound_accounts JOIN gold_account USING (account_id) LEFT JOIN monthly_features m USING (account_id)
GROUP BY ALL
