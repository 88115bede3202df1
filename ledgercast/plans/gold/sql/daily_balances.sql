-- uses: ledger_steps
WITH marked AS (
    SELECT *,
           NOT EXISTS (FROM ledger_steps o WHERE o.account_id = t.account_id AND o.date = t.date AND o.closes = t.opens) AS initial,
           NOT EXISTS (FROM ledger_steps o WHERE o.account_id = t.account_id AND o.date = t.date AND o.opens = t.closes) AS terminal
    FROM ledger_steps t
)
SELECT account_id, date, count(*) AS transaction_count,
       first(opens ORDER BY initial DESC, place) / 100 AS opening_balance,
       first(closes ORDER BY terminal DESC, IF(terminal, place, -place)) / 100 AS closing_balance,
       bool_or(initial) AS opening_by_chain, bool_or(terminal) AS closing_by_chain
FROM marked
GROUP BY ALL
