-- uses: ledger_steps
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.trans_id AS earlier, b.trans_id AS later
    FROM (FROM ledger_steps QUALIFY count(*) OVER (PARTITION BY account_id, date, closes) = 1) a
    JOIN (FROM ledger_steps QUALIFY count(*) OVER (PARTITION BY account_id, date, opens) = 1) b
      ON a.account_id = b.account_id AND a.date = b.date AND a.closes = b.opens AND a.trans_id <> b.trans_id
),
walk (trans_id, chain_head, position) AS (
    SELECT trans_id, trans_id, 1::BIGINT FROM ledger_steps ANTI JOIN links ON later = trans_id
    UNION ALL
    SELECT later, chain_head, position + 1 FROM walk JOIN links ON earlier = trans_id
)
SELECT trans_id, account_id, date, chain_head, position, max(position) OVER (PARTITION BY chain_head) AS chain_length
FROM ledger_steps LEFT JOIN walk USING (trans_id)
