SELECT experiment_id, generated_at AS last_report_at, generated_at + INTERVAL 8 DAY AS stale_from,
       lead(generated_at) OVER (PARTITION BY experiment_id ORDER BY generated_at) AS resolved_at,
       date_diff('microsecond', stale_from, coalesce(resolved_at, TIMESTAMP '2026-09-25 12:00:00')) / 1e6 AS stale_seconds
FROM (SELECT DISTINCT experiment_id, generated_at FROM drift_runs WHERE generated_at <= TIMESTAMP '2026-09-25 12:00:00')
QUALIFY stale_seconds > 0
