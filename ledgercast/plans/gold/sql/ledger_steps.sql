-- Transactions with exact money, and the balance in cents before and after each.
-- uses: silver_transactions
SELECT * REPLACE (amount::DECIMAL(24, 6) AS amount, balance::DECIMAL(24, 6) AS balance),
       last_day(date) AS reference_month,
       round_even(((balance::DECIMAL(24, 6) - IF(type = 'CREDITO', 1, -1) * amount::DECIMAL(24, 6)) * 100)::DOUBLE, 0)::BIGINT AS opens,
       round_even((balance::DECIMAL(24, 6) * 100)::DOUBLE, 0)::BIGINT AS closes,
       row_number() OVER (ORDER BY trans_id::BIGINT, trans_id) AS place
FROM silver_transactions
