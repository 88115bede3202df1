-- uses: windowed_requests
SELECT window_end, sum(IF(served.not_found > 0, served.not_found, 0))::BIGINT AS not_found,
       sum(coalesce(len(served.predicted), 0))::BIGINT AS predictions,
       not_found / (not_found + predictions) AS not_found_share, 4 * not_found > predictions AS breached
FROM windowed_requests WHERE path = '/predict'
GROUP BY window_end
HAVING not_found + predictions > 0
