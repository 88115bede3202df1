-- uses: distinct_requests, account_catalog
SELECT request_id, account_ids[1] AS account_id, position IS NOT NULL AS found, c.* EXCLUDE (account_id, position)
FROM distinct_requests LEFT JOIN account_catalog c ON c.account_id = account_ids[1]
WHERE path = '/api/accounts/{account_id}'
