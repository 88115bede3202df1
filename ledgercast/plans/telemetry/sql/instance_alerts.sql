WITH judged AS (
    SELECT instance_id, ts, 'ServingDown' AS alert, NOT up AS holds, INTERVAL 60 SECOND AS needs FROM api_scrapes
    UNION SELECT instance_id, ts, 'NoChampionLoaded', model_version IS NULL, INTERVAL 120 SECOND FROM api_scrapes
),
islands AS (
    SELECT *, lead(ts) OVER in_order AS next_ts,
           row_number() OVER in_order - row_number() OVER (PARTITION BY instance_id, alert, holds ORDER BY ts) AS island
    FROM judged
    WINDOW in_order AS (PARTITION BY instance_id, alert ORDER BY ts)
)
SELECT instance_id, alert, pending_since, min(ts) FILTER (ts >= pending_since + needs) AS fired_at,
       last(next_ts ORDER BY ts) AS resolved_at, count(*) AS probes
FROM (SELECT *, min(ts) OVER (PARTITION BY instance_id, alert, island) AS pending_since FROM islands WHERE holds)
GROUP BY ALL
HAVING fired_at IS NOT NULL
