-- uses: raw_rows
WITH keyed AS (
    SELECT table_name, cell.name AS column_name, nullif(cell.value, '') AS key, cells
    FROM (SELECT table_name, cells, unnest(cells[1:2]) AS cell FROM raw_rows)
    WHERE cell.name = cells[1].name OR table_name IN ('bronze_disp', 'bronze_card', 'bronze_loan')
),
per_key AS (
    SELECT table_name, column_name, key, count(*) AS n, count(DISTINCT cells) AS different FROM keyed GROUP BY ALL
)
SELECT table_name, column_name,
       sum(n)::BIGINT AS row_count,
       (sum(n) - sum(different))::BIGINT AS repeated_rows,
       coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS missing_keys,
       count(key) FILTER (n > 1) AS repeated_keys,
       count(key) FILTER (different > 1) AS conflicting_keys,
       coalesce(max(n) FILTER (key IS NOT NULL), 0) AS max_rows_per_key,
       missing_keys = 0 AND repeated_keys = 0 AS passed
FROM per_key
GROUP BY table_name, column_name
