-- uses: account_months, ledger_steps
SELECT account_id, reference_month, count(trans_id) AS transaction_count, count(DISTINCT date) AS active_days,
       count(*) FILTER (type = 'CREDITO') AS credit_transaction_count,
       count(*) FILTER (type IN ('DEBITO', 'SAQUE')) AS debit_transaction_count,
       coalesce(sum(amount) FILTER (type = 'CREDITO'), 0)::DOUBLE AS inflow_amount,
       coalesce(sum(amount) FILTER (type IN ('DEBITO', 'SAQUE')), 0)::DOUBLE AS outflow_amount,
       coalesce(sum(IF(type = 'CREDITO', amount, -amount)), 0)::DOUBLE AS net_flow,
       avg(amount) AS avg_transaction_amount,
       min(amount)::DOUBLE AS min_transaction_amount, max(amount)::DOUBLE AS max_transaction_amount
FROM account_months LEFT JOIN ledger_steps USING (account_id, reference_month)
GROUP BY ALL
