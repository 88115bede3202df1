-- Each request once for every ten-minute window that holds it. The first 20 of those ends also close a five-minute window.
-- uses: distinct_requests
SELECT *, coalesce(path, 'não-encontrada') AS route, step <= 20 AS in_short_window,
       time_bucket(INTERVAL 15 SECOND, ts) + step * INTERVAL 15 SECOND AS window_end
FROM (SELECT * EXCLUDE (account_ids), unnest(range(1, 41)) AS step FROM distinct_requests)
WHERE route NOT IN ('/metrics', '/static')
