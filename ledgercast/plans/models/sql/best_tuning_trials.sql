WITH trials AS (
    SELECT *, list_sum(fold_maes) / 4 AS score FROM model_runs
    WHERE len(fold_maes) = 4 AND len(list_filter(fold_maes, lambda error: isfinite(error))) = 4
),
best AS (SELECT DISTINCT ON (parent_run_id) * FROM trials ORDER BY score, start_time, run_id)
SELECT s.run_id, s.experiment_id, s.run_name, s.default_cv_mae,
       (SELECT count(*) FROM trials t WHERE t.parent_run_id = s.run_id) AS n_trials,
       IF(b.run_id IS NULL, 'default', 'tuned') AS source, b.run_id AS best_run_id, b.params,
       coalesce(b.score, s.default_cv_mae) AS cv_mae
FROM model_runs s
LEFT JOIN best b
  ON b.parent_run_id = s.run_id AND (s.default_cv_mae IS NULL OR isnan(s.default_cv_mae) OR b.score < s.default_cv_mae)
WHERE s.parent_run_id IS NULL AND starts_with(s.run_name, 'tuning_')
