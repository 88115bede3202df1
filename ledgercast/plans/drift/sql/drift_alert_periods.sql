-- uses: drift_verdicts
WITH islands AS (
    SELECT *, lead(generated_at) OVER in_order AS next_at, row_number() OVER in_order AS turn,
           row_number() OVER (PARTITION BY experiment_id, drift_detected ORDER BY generated_at, report_id) AS own_turn
    FROM drift_verdicts WHERE generated_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY experiment_id ORDER BY generated_at, report_id)
)
SELECT experiment_id, first(report_id ORDER BY turn) AS first_report_id, min(generated_at) AS detected_at,
       last(next_at ORDER BY turn) AS resolved_at, count(*) AS reports, max(drift_share) AS peak_share
FROM islands WHERE drift_detected
GROUP BY experiment_id, turn - own_turn
