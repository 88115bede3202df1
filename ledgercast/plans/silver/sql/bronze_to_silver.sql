-- uses: raw_rows, silver_districts, silver_accounts, silver_clients, silver_orders, silver_transactions, sound_accounts
WITH clean (table_name, account_id) AS (
    SELECT 'district', NULL FROM silver_districts
    UNION ALL SELECT 'account', account_id FROM silver_accounts
    UNION ALL SELECT 'client', account_id FROM silver_clients
    UNION ALL SELECT 'order', account_id FROM silver_orders
    UNION ALL SELECT 'trans', account_id FROM silver_transactions
)
SELECT table_name,
       (SELECT count(*) FROM raw_rows r WHERE r.table_name = 'bronze_' || clean.table_name) AS bronze_rows,
       count(*) AS clean_rows,
       count(*) FILTER (table_name = 'district' OR sound.account_id IS NOT NULL) AS published_rows,
       count(*) - published_rows AS held_rows
FROM clean LEFT JOIN sound_accounts sound USING (account_id)
GROUP BY table_name
