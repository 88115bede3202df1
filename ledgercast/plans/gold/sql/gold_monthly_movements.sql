-- uses: monthly_features, silver_accounts
SELECT account_id, reference_month, date_diff('month', a.date, reference_month) AS account_age_months,
       year(reference_month) AS year, month(reference_month) AS month, f.* EXCLUDE (account_id, reference_month)
FROM monthly_features f LEFT JOIN silver_accounts a USING (account_id)
