-- uses: spaced_words
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM spaced_words
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
           unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS wording
    FROM spaced_words
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place, true AS gone
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY wording ORDER BY doc_id, start) > 1)
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN placed USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
