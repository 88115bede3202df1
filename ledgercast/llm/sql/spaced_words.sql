-- The words between white space of every document: as they are, and with A to Z lowered.
SELECT doc_id, coalesce(text, '') AS text,
       regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
       list_transform(words, lambda word: translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
           AS lowered
FROM documents
