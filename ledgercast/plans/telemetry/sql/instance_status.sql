WITH seen AS (
    SELECT *, lag(model_version IGNORE NULLS) OVER (PARTITION BY instance_id ORDER BY ts) AS version_before
    FROM (SELECT DISTINCT * FROM api_scrapes)
)
SELECT instance_id, ts AS last_seen, up, model_version,
       date_diff('microsecond', model_loaded_at, ts) / 1e6 AS model_age_seconds,
       count(*) OVER whole AS probes, count(*) FILTER (up) OVER whole / probes AS availability,
       count(*) FILTER (model_version <> version_before) OVER whole AS model_changes
FROM seen
WINDOW whole AS (PARTITION BY instance_id)
QUALIFY ts = max(ts) OVER whole
