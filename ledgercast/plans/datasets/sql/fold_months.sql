-- The role of each training month in each fold.
-- uses: chronological_split
WITH numbered AS (
    SELECT event_timestamp, row_number() OVER (ORDER BY event_timestamp) AS n, count(*) OVER () // 5 AS block
    FROM chronological_split WHERE split = 'treino'
)
SELECT fold, IF(n < fold * block, 'train', 'val') AS role, event_timestamp
FROM numbered JOIN range(1, 5) folds (fold) ON n <> fold * block AND (fold = 4 OR n <= (fold + 1) * block)
