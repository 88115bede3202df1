-- Every element of every request's account list, trimmed, with its place in the list.
-- uses: distinct_requests
SELECT request_id, reference_month, place,
       regexp_replace(sent, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS account_id
FROM (SELECT *, unnest(account_ids) AS sent, generate_subscripts(account_ids, 1) AS place FROM distinct_requests)
