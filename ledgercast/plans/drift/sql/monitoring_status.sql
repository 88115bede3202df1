-- uses: drift_verdicts, drift_entries, retrain_decisions
WITH details AS (
    SELECT v.*,
           (SELECT any_value(current_window) FROM drift_runs r WHERE r.report_id = v.report_id) AS current_window,
           coalesce((SELECT list(name ORDER BY score DESC, name)[1:5] FROM drift_entries e
                     WHERE e.report_id = v.report_id AND drifted AND name IS NOT NULL), []) AS top_drifted,
           (SELECT max(d.generated_at) FROM retrain_decisions d
            WHERE d.experiment_id = v.experiment_id AND recorded) AS last_retrain_at
    FROM drift_verdicts v
)
SELECT experiment_id, report_id, n_features IS NOT NULL AS available, generated_at, current_window, n_drifted,
       drift_share, drift_detected, top_drifted, last_retrain_at
FROM (SELECT experiment_id, max(report_id) AS report_id FROM drift_runs GROUP BY ALL)
LEFT JOIN details USING (experiment_id, report_id)
