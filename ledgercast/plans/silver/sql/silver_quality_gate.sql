-- uses: silver_districts, silver_accounts, silver_clients, silver_orders, silver_transactions
WITH keys (rule, key) AS (
    SELECT 'key_district', district_id FROM silver_districts
    UNION ALL SELECT 'key_account', account_id FROM silver_accounts
    UNION ALL SELECT 'key_client', client_id FROM silver_clients
    UNION ALL SELECT 'key_order', order_id FROM silver_orders
    UNION ALL SELECT 'key_trans', trans_id FROM silver_transactions
),
counts (rule, violations) AS (
    SELECT rule, count(*) FILTER (key IS NULL OR sharing > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY rule, key) AS sharing FROM keys) GROUP BY rule
    UNION ALL SELECT 'account_district', count(*) FROM silver_accounts ANTI JOIN silver_districts USING (district_id)
    UNION ALL SELECT 'client_district', count(*) FROM silver_clients ANTI JOIN silver_districts USING (district_id)
    UNION ALL SELECT 'client_account', count(*) FROM silver_clients ANTI JOIN silver_accounts USING (account_id)
    UNION ALL SELECT 'order_account', count(*) FROM silver_orders ANTI JOIN silver_accounts USING (account_id)
    UNION ALL SELECT 'trans_account', count(*) FROM silver_transactions ANTI JOIN silver_accounts USING (account_id)
    UNION ALL
    SELECT 'one_owner', count(*) FROM silver_accounts a
    WHERE (SELECT count(*) FROM silver_clients c WHERE c.account_id = a.account_id AND relationship_type = 'TITULAR') <> 1
    UNION ALL
    SELECT 'card_owner', count(card_id) FROM silver_clients WHERE relationship_type IS DISTINCT FROM 'TITULAR'
)
SELECT *, sum(violations) OVER () = 0 AS published FROM counts
