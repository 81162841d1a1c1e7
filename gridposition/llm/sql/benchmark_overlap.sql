-- Document windows joined to benchmark windows on their words, without any hashing.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT side, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, size, unnest(range(len(words) - size + 1)) AS first,
           unnest([array_to_string(words[n + 1:n + size], ' ')
                   FOR n IN range(len(words) - size + 1)]) AS phrase
    FROM worded JOIN sizes ON side = 'document' OR size = least(len(words), 13)
), hit_words AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item_id, unnest(range(d.first, d.first + d.size)) AS word
    FROM windows d JOIN windows i USING (phrase)
    WHERE d.side = 'document' AND i.side = 'item'
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE side = 'document'
