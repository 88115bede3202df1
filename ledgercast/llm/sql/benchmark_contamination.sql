-- uses: plain_words
WITH items AS (
    SELECT item_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                       '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 13) AS width
    FROM benchmark WHERE len(words) > 0
), windows AS (
    SELECT item_id, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS wording
    FROM items
), ahead AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS place,
           unnest([words[i:i + 12] FOR i IN range(1, len(words) + 1)]) AS following
    FROM plain_words
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM ahead JOIN windows ON following[1] = wording[1] AND following[1:width] = wording
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM plain_words LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
