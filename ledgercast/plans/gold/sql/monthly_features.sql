-- Every monthly feature that comes from the ledger alone.
-- uses: monthly_flows, monthly_spending_mix, monthly_balances, monthly_history
FROM monthly_flows
JOIN monthly_spending_mix USING (account_id, reference_month)
JOIN monthly_balances USING (account_id, reference_month)
JOIN monthly_history USING (account_id, reference_month)
