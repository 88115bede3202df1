-- uses: monthly_flows, monthly_balances
WITH months AS (FROM monthly_flows JOIN monthly_balances USING (account_id, reference_month)),
pairs AS (
    SELECT now, past, date_diff('month', past.reference_month, now.reference_month) AS back
    FROM months now JOIN months past USING (account_id)
    WHERE back BETWEEN 0 AND 5
)
SELECT now.account_id, now.reference_month,
       max(past.outflow_amount) FILTER (back = 1) AS previous_month_outflow,
       max(past.inflow_amount) FILTER (back = 1) AS previous_month_inflow,
       avg(past.outflow_amount) FILTER (back < 3) AS outflow_3m_avg,
       sum(past.outflow_amount) FILTER (back < 3) AS outflow_3m_sum,
       avg(past.outflow_amount) AS outflow_6m_avg,
       avg(past.inflow_amount) FILTER (back < 3) AS inflow_3m_avg,
       avg(past.avg_balance) FILTER (back < 3) AS avg_balance_3m,
       avg(past.transaction_count) FILTER (back < 3) AS transaction_count_3m_avg,
       (now.outflow_amount - previous_month_outflow) / nullif(previous_month_outflow, 0) AS outflow_mom_change,
       (now.inflow_amount - previous_month_inflow) / nullif(previous_month_inflow, 0) AS inflow_mom_change,
       now.closing_balance - max(past.closing_balance) FILTER (back = 1) AS balance_mom_change
FROM pairs
GROUP BY now
