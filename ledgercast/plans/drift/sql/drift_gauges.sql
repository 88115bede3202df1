-- uses: drift_verdicts, drift_entries, retrain_decisions
WITH latest AS (
    SELECT DISTINCT ON (v.experiment_id) v.*, feature_threshold, drift_share_threshold, current_rows
    FROM drift_verdicts v JOIN drift_runs USING (report_id) ORDER BY report_id DESC
),
wide AS (
    SELECT experiment_id, drift_detected::DOUBLE AS drift_detected, drift_share, drift_share_threshold,
           n_features AS drift_features_total, n_drifted AS drift_features_drifted,
           feature_threshold AS drift_feature_threshold, current_rows AS drift_current_rows,
           epoch(generated_at) AS drift_report_timestamp_seconds,
           (SELECT epoch(max(d.generated_at)) FROM retrain_decisions d
            WHERE d.experiment_id = latest.experiment_id AND recorded) AS retrain_last_timestamp_seconds
    FROM latest
),
ranked AS (
    SELECT experiment_id, name, max(score) AS value,
           row_number() OVER (PARTITION BY experiment_id ORDER BY max(score) DESC, name) AS place
    FROM drift_entries SEMI JOIN latest USING (report_id)
    WHERE name IS NOT NULL AND NOT isnan(score)
    GROUP BY experiment_id, name
)
SELECT experiment_id, metric, '' AS feature, value, NULL::BIGINT AS top_rank
FROM wide UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (experiment_id))))
UNION ALL
SELECT experiment_id, 'drift_feature_score', name, value, IF(place <= 10, place, NULL) FROM ranked
