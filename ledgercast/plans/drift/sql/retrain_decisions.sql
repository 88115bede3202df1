-- uses: drift_verdicts
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY generated_at, report_id) AS turn
    FROM drift_verdicts JOIN (SELECT DISTINCT report_id, retrain_enabled, dry_run FROM drift_runs) USING (report_id)
    WHERE generated_at IS NOT NULL
),
decided AS (
    SELECT 0::BIGINT AS turn, report_id, experiment_id, generated_at, NULL::TIMESTAMP AS last_retrain_at,
           '' AS reason, FALSE AS recorded
    FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.turn, q.report_id, q.experiment_id, q.generated_at,
           IF(d.recorded, d.generated_at, d.last_retrain_at) AS since,
           CASE
               WHEN NOT retrain_enabled THEN 'disabled'
               WHEN NOT drift_detected THEN 'no_drift'
               WHEN q.generated_at < since + INTERVAL 14 DAY THEN 'cooldown'
               ELSE 'retrain'
           END AS why,
           why = 'retrain' AND NOT dry_run
    FROM decided d JOIN queue q ON q.experiment_id = d.experiment_id AND q.turn = d.turn + 1
)
SELECT * EXCLUDE (turn) FROM decided WHERE turn > 0
