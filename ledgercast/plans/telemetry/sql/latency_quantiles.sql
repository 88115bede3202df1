-- uses: windowed_requests
WITH bounds AS (
    SELECT unnest([0, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10]::DOUBLE[]) AS low,
           unnest([0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10, 'infinity'::DOUBLE]) AS high
),
buckets AS (
    SELECT window_end, route, low, least(high, 10) - low AS width, count(*) AS own,
           sum(count(*)) OVER (PARTITION BY window_end, route ORDER BY low) AS reached,
           sum(count(*)) OVER (PARTITION BY window_end, route) AS total
    FROM (FROM windowed_requests WHERE in_short_window AND NOT isnan(duration_seconds))
    JOIN bounds ON duration_seconds <= high AND (duration_seconds > low OR low = 0)
    GROUP BY window_end, route, low, high
)
SELECT window_end, route, sum(own)::BIGINT AS n,
       arg_min(low + width * (0.5 * total - reached + own) / own, low) FILTER (2 * reached >= total) AS p50,
       arg_min(low + width * (0.95 * total - reached + own) / own, low) FILTER (20 * reached >= 19 * total) AS p95,
       route = '/predict' AND 20 * sum(IF(low < 1, own, 0)) < 19 * n AS breached
FROM buckets
GROUP BY window_end, route
