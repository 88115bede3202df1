-- uses: clean_rows
SELECT account.key AS account_id, account.cell['district_id'].raw AS district_id,
       account.cell['frequency'].label AS frequency, account.cell['date'].day AS date,
       loan.key AS loan_id, loan.cell['date'].day AS loan_date, loan.cell['amount'].number AS loan_amount,
       loan.cell['duration'].number::BIGINT AS loan_duration, loan.cell['payments'].number AS loan_payments,
       loan.cell['status'].raw AS loan_status
FROM (FROM clean_rows WHERE table_name = 'bronze_account') account
LEFT JOIN (FROM clean_rows WHERE table_name = 'bronze_loan') loan ON loan.cell['account_id'].raw = account.key
WHERE frequency IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY account.key) = 1
