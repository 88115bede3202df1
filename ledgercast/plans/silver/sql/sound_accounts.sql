-- The accounts that silver publishes.
-- uses: silver_districts, silver_accounts, silver_clients
SELECT account_id
FROM silver_accounts a SEMI JOIN silver_districts USING (district_id)
WHERE (SELECT count(*) FROM silver_clients c WHERE c.account_id = a.account_id AND relationship_type = 'TITULAR') = 1
EXCEPT SELECT account_id FROM silver_clients WHERE card_id IS NOT NULL AND relationship_type IS DISTINCT FROM 'TITULAR'
EXCEPT SELECT account_id FROM silver_clients ANTI JOIN silver_districts USING (district_id)
