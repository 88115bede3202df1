-- uses: distinct_requests
WITH compared AS (
    SELECT hour_start, value,
           unnest(['0', '500', '1000', '2500', '5000', '10000', '20000', '50000', '100000', '300000', '+Inf']) AS le
    FROM (
        SELECT date_trunc('hour', ts) AS hour_start, unnest(served.predicted) AS value
        FROM distinct_requests WHERE path = '/predict'
    )
    WHERE NOT isnan(value)
),
counted AS (SELECT hour_start, le, count(*) FILTER (value <= le::DOUBLE) AS reached FROM compared GROUP BY ALL)
SELECT hour_start, le, reached - lag(reached, 1, 0) OVER (PARTITION BY hour_start ORDER BY le::DOUBLE) AS bucket_count,
       reached AS cumulative_count
FROM counted
