-- Wasserstein distances by a full sort: for the latest months (as_of null), and for the end of each year.
-- uses: chronological_split, outflow_labels, feature_values
WITH year_ends AS (SELECT max(event_timestamp) AS as_of FROM chronological_split GROUP BY year(event_timestamp)),
windows (as_of, reference_month, is_current) AS (
    SELECT as_of, event_timestamp, row_number() OVER (PARTITION BY as_of ORDER BY event_timestamp DESC) <= 3
    FROM year_ends JOIN chronological_split ON event_timestamp <= as_of
    QUALIFY count(*) OVER (PARTITION BY as_of) > 3
    UNION ALL SELECT NULL, event_timestamp, FALSE FROM chronological_split WHERE split IN ('treino', 'validacao')
    UNION ALL (SELECT NULL, event_timestamp, TRUE FROM chronological_split ORDER BY event_timestamp DESC LIMIT 3)
),
steps AS (
    SELECT as_of, feature, value, is_current, lead(value) OVER so_far - value AS width,
           count(value) FILTER (is_current) OVER so_far / count(value) FILTER (is_current) OVER whole
           - count(value) FILTER (NOT is_current) OVER so_far / count(value) FILTER (NOT is_current) OVER whole AS height
    FROM feature_values v
    SEMI JOIN outflow_labels l ON l.account_id = v.account_id AND event_timestamp = v.reference_month
    JOIN windows USING (reference_month)
    WINDOW whole AS (PARTITION BY as_of, feature),
           so_far AS (PARTITION BY as_of, feature ORDER BY value NULLS LAST)
),
measured AS (
    SELECT as_of, feature, count(value) FILTER (NOT is_current) AS reference_n, count(value) FILTER (is_current) AS current_n,
           IF(reference_n * current_n > 0, sum(width * abs(height)), NULL) AS distance,
           IF(current_n > 0, stddev_pop(value) FILTER (NOT is_current), NULL) AS reference_std
    FROM steps GROUP BY as_of, feature
)
SELECT *, distance / greatest(reference_std, 0.001) AS score, coalesce(score > 0.1, FALSE) AS drifted FROM measured
