-- uses: account_months, gold_account
SELECT m.account_id, reference_month, card.account_id IS NOT NULL AS has_card, card.card_type,
       loan.account_id IS NOT NULL AS has_loan,
       loan.loan_amount, loan.loan_duration, loan.loan_payments, loan.loan_payment_ratio
FROM account_months m
JOIN gold_account a ON a.account_id = m.account_id AND a.account_open_date <= reference_month
LEFT JOIN gold_account card ON card.account_id = m.account_id AND card.card_issued_date <= reference_month
LEFT JOIN gold_account loan ON loan.account_id = m.account_id AND loan.loan_date <= reference_month
