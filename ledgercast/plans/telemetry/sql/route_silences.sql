WITH traffic AS (
    SELECT coalesce(path, 'não-encontrada') AS route, ts FROM api_requests WHERE route NOT IN ('/metrics', '/static')
),
times AS (
    SELECT route, ts, bool_or(is_request) AS is_request
    FROM (
        SELECT route, ts, TRUE AS is_request FROM traffic
        UNION SELECT route, (SELECT min(ts) FROM api_requests), FALSE FROM traffic
        UNION SELECT route, (SELECT max(ts) FROM api_requests), FALSE FROM traffic
    )
    GROUP BY ALL
)
SELECT route, lag(ts) OVER (PARTITION BY route ORDER BY ts) AS silent_from, ts AS silent_until,
       date_diff('microsecond', silent_from, ts) / 1e6 AS silent_seconds, is_request AS resumed
FROM times
QUALIFY silent_seconds > 300
