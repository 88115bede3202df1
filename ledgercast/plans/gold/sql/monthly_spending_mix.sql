-- uses: account_months, ledger_steps
SELECT account_id, reference_month,
       count(*) FILTER (operation LIKE 'SAQUE%') AS withdrawal_transaction_count,
       count(*) FILTER (operation LIKE 'TRANSFERENCIA%') AS transfer_transaction_count,
       sum(IF(operation = 'SAQUE_DINHEIRO', amount, 0))::DOUBLE AS cash_withdrawal_amount,
       count(*) FILTER (operation = 'SAQUE_DINHEIRO') AS cash_withdrawal_count,
       sum(IF(operation = 'SAQUE_CARTAO', amount, 0))::DOUBLE AS card_withdrawal_amount,
       count(*) FILTER (operation = 'SAQUE_CARTAO') AS card_withdrawal_count,
       sum(IF(operation = 'TRANSFERENCIA_ENVIADA', amount, 0))::DOUBLE AS transfer_out_amount,
       count(*) FILTER (operation = 'TRANSFERENCIA_ENVIADA') AS transfer_out_count,
       sum(IF(operation = 'TRANSFERENCIA_RECEBIDA', amount, 0))::DOUBLE AS transfer_in_amount,
       count(*) FILTER (operation = 'TRANSFERENCIA_RECEBIDA') AS transfer_in_count,
       sum(IF(k_symbol = 'PAGAMENTO_EMPRESTIMO', amount, 0))::DOUBLE AS loan_payment_amount,
       count(*) FILTER (k_symbol = 'PAGAMENTO_EMPRESTIMO') AS loan_payment_count,
       sum(IF(k_symbol = 'SEGURO', amount, 0))::DOUBLE AS insurance_payment_amount,
       sum(IF(k_symbol = 'PAGAMENTO_DOMESTICO', amount, 0))::DOUBLE AS domestic_payment_amount,
       sum(IF(k_symbol = 'JUROS', amount, 0))::DOUBLE AS interest_amount,
       sum(IF(k_symbol = 'JUROS_PENALIDADE', amount, 0))::DOUBLE AS penalty_interest_amount
FROM account_months LEFT JOIN ledger_steps USING (account_id, reference_month)
GROUP BY ALL
