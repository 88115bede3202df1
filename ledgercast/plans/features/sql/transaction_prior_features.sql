-- uses: silver_transactions, monthly_features
SELECT trans_id, t.account_id, date, amount, reference_month AS features_as_of,
       closing_balance, avg_transaction_amount, outflow_3m_avg, previous_month_outflow
FROM silver_transactions t ASOF JOIN monthly_features m ON m.account_id = t.account_id AND date >= reference_month
