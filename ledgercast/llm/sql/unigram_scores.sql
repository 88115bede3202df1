-- uses: spaced_words
-- A space, which no word can be, stands for the end token.
WITH RECURSIVE checksums AS (  -- CRC-32 of the id's digits, one bit at a time
    SELECT doc_id, 0 AS bits, 4294967295 AS crc FROM documents
    UNION ALL
    SELECT doc_id, bits + 1, xor(fed >> 1, (fed & 1) * 3988292384)
    FROM (SELECT *, IF(bits % 8 = 0, xor(crc, ascii((doc_id::VARCHAR)[bits // 8 + 1])), crc) AS fed FROM checksums)
    WHERE bits < 8 * length(doc_id::VARCHAR)
), tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out, unnest(lowered || [' ']) AS token
    FROM spaced_words JOIN checksums USING (doc_id)
    WHERE bits = 8 * length(doc_id::VARCHAR)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY ALL
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
