-- The model's inputs for every account and month.
-- uses: monthly_features
SELECT account_id, reference_month, COLUMNS(* EXCLUDE (account_id, reference_month))::DOUBLE
FROM (
    SELECT account_id, reference_month, active_days, inflow_amount, outflow_amount, net_flow, transaction_count,
           avg_transaction_amount, max_transaction_amount, opening_balance, closing_balance, avg_balance, min_balance,
           max_balance, cash_withdrawal_amount, card_withdrawal_amount, transfer_out_amount, loan_payment_amount,
           insurance_payment_amount, domestic_payment_amount, previous_month_outflow, previous_month_inflow,
           outflow_3m_avg, outflow_3m_sum, outflow_6m_avg, inflow_3m_avg, avg_balance_3m, transaction_count_3m_avg,
           outflow_mom_change, inflow_mom_change, balance_mom_change
    FROM monthly_features
)
