WITH probes AS (SELECT DISTINCT * FROM api_scrapes WHERE requests_total IS NOT NULL AND errors_total IS NOT NULL),
steps AS (
    SELECT new.instance_id, new.requests_total < old.requests_total AS restarted,
           new.requests_total - IF(restarted, 0, old.requests_total) AS more_requests,
           new.errors_total - IF(new.errors_total < old.errors_total, 0, old.errors_total) AS more_errors,
           time_bucket(INTERVAL 15 SECOND, new.ts) + unnest(range(1, 21)) * INTERVAL 15 SECOND AS window_end
    FROM probes new ASOF JOIN probes old ON new.instance_id = old.instance_id AND new.ts > old.ts
)
SELECT window_end, count(DISTINCT instance_id) AS instances, sum(more_requests)::BIGINT AS requests,
       sum(more_errors)::BIGINT AS errors, count(*) FILTER (restarted) AS restarts,
       requests / 300 AS per_second, errors / nullif(requests, 0) AS error_share
FROM steps
GROUP BY window_end
