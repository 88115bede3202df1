-- Every feature entry of every stored report.
SELECT report_id, experiment_id, entry.name, entry.score,
       coalesce(entry.score > feature_threshold AND NOT isnan(entry.score), FALSE) AS drifted
FROM (SELECT *, unnest(features) AS entry FROM (SELECT DISTINCT ON (report_id) * FROM drift_runs))
