-- uses: windowed_requests
SELECT window_end, count(*) AS requests, count(*) FILTER (status // 100 = 5) AS errors,
       errors / requests AS error_share, 20 * errors > requests AS breached
FROM windowed_requests WHERE in_short_window
GROUP BY window_end
