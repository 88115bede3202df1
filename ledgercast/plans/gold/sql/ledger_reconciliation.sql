-- uses: monthly_flows, monthly_balances
WITH gaps AS (
    SELECT f.reference_month, transaction_count,
           round_even((100 * net_flow::DECIMAL(24, 6))::DOUBLE, 0) AS net_cents,
           abs(round(100 * b.closing_balance) - round(100 * b.opening_balance) - net_cents) AS cents,
           b.opening_balance <> earlier.closing_balance AS broken
    FROM monthly_flows f
    JOIN monthly_balances b USING (account_id, reference_month)
    LEFT JOIN monthly_balances earlier
      ON earlier.account_id = f.account_id AND earlier.reference_month = last_day(f.reference_month - INTERVAL 1 MONTH)
)
SELECT reference_month, count(*) AS accounts, count(*) FILTER (transaction_count = 0) AS idle_accounts,
       count(*) FILTER (cents > 0) AS unbalanced_accounts, unbalanced_accounts / accounts AS unbalanced_share,
       sum(cents) / 100 AS total_gap, max(cents) / 100 AS max_gap, count(*) FILTER (broken) AS carry_breaks
FROM gaps
GROUP BY reference_month
