-- uses: drift_comparisons
SELECT * EXCLUDE (as_of) FROM drift_comparisons WHERE as_of IS NULL
