-- uses: windowed_requests
SELECT window_end, route, count(*) AS requests, requests / 300 AS per_second,
       sum(requests) OVER (PARTITION BY window_end) / 300 AS total_per_second
FROM windowed_requests WHERE in_short_window
GROUP BY window_end, route
