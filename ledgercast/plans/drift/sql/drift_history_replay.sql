-- uses: drift_comparisons
SELECT * EXCLUDE (distance, reference_std),
       count(*) FILTER (drifted) OVER (PARTITION BY as_of) / 29 AS drift_share, drift_share >= 0.5 AS drift_detected
FROM drift_comparisons
WHERE as_of IS NOT NULL
