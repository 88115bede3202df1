-- uses: error_rate, latency_quantiles, not_found_ratio
WITH breaches (alert, needs, window_end, value) AS (
    SELECT 'HighServerErrorRate', INTERVAL 5 MINUTE, window_end, error_share FROM error_rate WHERE breached
    UNION ALL SELECT 'HighPredictLatency', INTERVAL 5 MINUTE, window_end, p95 FROM latency_quantiles WHERE breached
    UNION ALL
    SELECT 'HighAccountsNotFoundRate', INTERVAL 10 MINUTE, window_end, not_found_share FROM not_found_ratio WHERE breached
),
islands AS (
    SELECT *, epoch(window_end) - 15 * row_number() OVER (PARTITION BY alert ORDER BY window_end) AS island FROM breaches
)
SELECT alert, min(window_end) AS pending_since,
       IF(max(window_end) >= pending_since + needs, pending_since + needs, NULL) AS fired_at,
       max(window_end) + INTERVAL 15 SECOND AS resolved_at, max(value) AS peak_value
FROM islands
GROUP BY alert, needs, island
