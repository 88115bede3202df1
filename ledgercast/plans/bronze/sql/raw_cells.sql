-- One row per raw value.
-- uses: raw_rows
SELECT table_name, key, cell.name AS column_name, cell.value AS raw_value
FROM (SELECT table_name, key, unnest(cells) AS cell FROM raw_rows)
