-- Every month from each account's first transaction to its last.
-- uses: silver_transactions
SELECT account_id,
       last_day(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))) AS reference_month
FROM silver_transactions
GROUP BY account_id
