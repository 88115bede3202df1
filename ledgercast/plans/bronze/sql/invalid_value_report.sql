-- uses: raw_cells, read_values
SELECT c.table_name, c.column_name, coalesce(c.raw_value, '') AS raw_value, v.problem, count(*) AS row_count
FROM raw_cells c
JOIN read_values v
  ON v.table_name = c.table_name AND v.column_name = c.column_name AND v.raw_value IS NOT DISTINCT FROM c.raw_value
WHERE v.problem IS NOT NULL
GROUP BY ALL
