WITH runs AS (
    SELECT *, regexp_extract(run_name, '(?s)^treino_(.+)_\d{4}-\d\d-\d\d$', 1) AS model FROM model_runs
),
champions AS (
    SELECT DISTINCT ON (experiment_id) * FROM runs WHERE promoted_at IS NOT NULL ORDER BY promoted_at DESC, run_id DESC
),
compared AS (
    SELECT DISTINCT ON (r.experiment_id, r.model)
           r.experiment_id, r.model, r.run_id, IF(r.model_kind = 'baseline', 'baseline', 'candidate') AS kind,
           r.test_mae, coalesce(r.model = c.model, FALSE) AS is_champion
    FROM runs r JOIN champions c USING (experiment_id, test_window)
    WHERE r.start_time BETWEEN c.start_time - INTERVAL 3 HOUR AND c.start_time + INTERVAL 3 HOUR
      AND r.parent_run_id IS NULL AND isfinite(r.test_mae) AND r.model <> ''
    ORDER BY r.start_time DESC, r.run_id DESC
)
SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY test_mae, model) AS position,
       1 - test_mae / nullif(min(test_mae) FILTER (kind = 'baseline') OVER (PARTITION BY experiment_id), 0) AS skill
FROM compared
