-- uses: chronological_split, feature_drift_scores
WITH learned AS (FROM chronological_split WHERE split IN ('treino', 'validacao')),
recent AS (FROM chronological_split ORDER BY event_timestamp DESC LIMIT 3)
SELECT (SELECT min(event_timestamp) || '..' || max(event_timestamp) FROM learned) AS reference_window,
       (SELECT min(event_timestamp) || '..' || max(event_timestamp) FROM recent) AS current_window,
       (SELECT sum(row_count)::BIGINT FROM learned) AS reference_rows,
       (SELECT sum(row_count)::BIGINT FROM recent) AS current_rows,
       count(*) AS n_features, count(*) FILTER (drifted) AS n_drifted,
       coalesce(list(feature ORDER BY feature) FILTER (drifted), []) AS drifted_features,
       n_drifted / n_features AS drift_share, drift_share >= 0.5 AS drift_detected,
       0.1::DOUBLE AS feature_threshold, 0.5::DOUBLE AS drift_share_threshold
FROM feature_drift_scores
