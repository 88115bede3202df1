-- uses: drift_entries
SELECT report_id, experiment_id, generated_at, count(*) AS n_features, count(*) FILTER (drifted) AS n_drifted,
       n_drifted / n_features AS drift_share, drift_share >= drift_share_threshold AS drift_detected
FROM (SELECT DISTINCT ON (report_id) * FROM drift_runs) JOIN drift_entries USING (report_id, experiment_id)
GROUP BY report_id, experiment_id, generated_at, drift_share_threshold
