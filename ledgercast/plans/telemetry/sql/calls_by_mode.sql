-- uses: windowed_requests
SELECT window_end, IF(reference_month IS NULL, 'online', 'historico') AS mode, count(*) AS calls,
       sum(coalesce(len(served.predicted), 0))::BIGINT AS predictions,
       calls / 300 AS calls_per_second, predictions / 300 AS predictions_per_second
FROM windowed_requests WHERE in_short_window AND path = '/predict' AND status IN (200, 404)
GROUP BY window_end, mode
