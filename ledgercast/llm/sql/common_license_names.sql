-- uses: plain_words
WITH places AS (
    SELECT doc_id, place - 1 AS start,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
                WHEN [word, lead(word) OVER text, lead(word, 2) OVER text] = ['general', 'public', 'license'] THEN 'gpl'
           END AS label
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM plain_words)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM plain_words LEFT JOIN places USING (doc_id)
GROUP BY ALL
