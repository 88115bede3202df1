-- The raw rows with a well-formed, unambiguous key and no unreadable value, as a map from column to reading.
-- uses: raw_rows, raw_cells, read_values
WITH usable_keys AS (
    SELECT table_name, key FROM raw_rows
    WHERE regexp_full_match(key, '[0-9]{1,18}')
    GROUP BY ALL HAVING count(DISTINCT cells) = 1
)
SELECT c.table_name, c.key,
       map_from_entries(list((
           c.column_name,
           {'raw': c.raw_value, 'text': text, 'label': label, 'number': number, 'day': day, 'female': female}
       ))) AS cell
FROM (SELECT DISTINCT * FROM raw_cells SEMI JOIN usable_keys USING (table_name, key)) c
JOIN read_values v
  ON v.table_name = c.table_name AND v.column_name = c.column_name AND v.raw_value IS NOT DISTINCT FROM c.raw_value
GROUP BY ALL
HAVING count(problem) = 0
