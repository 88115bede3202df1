-- uses: account_months, ledger_steps, daily_balances
WITH levels AS (
    SELECT account_id, reference_month, min(date) AS first_day,
           avg(balance) AS mean, min(balance)::DOUBLE AS lowest, max(balance)::DOUBLE AS highest
    FROM ledger_steps GROUP BY ALL
)
SELECT m.account_id, m.reference_month,
       coalesce(opening.opening_balance, latest.closing_balance) AS opening_balance, latest.closing_balance,
       coalesce(mean, latest.closing_balance) AS avg_balance,
       coalesce(lowest, latest.closing_balance) AS min_balance,
       coalesce(highest, latest.closing_balance) AS max_balance
FROM account_months m
ASOF JOIN daily_balances latest ON latest.account_id = m.account_id AND m.reference_month >= latest.date
LEFT JOIN levels ON levels.account_id = m.account_id AND levels.reference_month = m.reference_month
LEFT JOIN daily_balances opening ON opening.account_id = m.account_id AND opening.date = first_day
