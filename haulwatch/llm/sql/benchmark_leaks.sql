WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), spaced AS (
    SELECT side, id, regexp_replace(
        lower(text),
        '[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}'
            || '\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]\p{M}*',
        ' \0 ', 'g') AS text
    FROM texts
), tokens AS (
    SELECT side, id, regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+') AS words FROM spaced
), sought AS (
    SELECT *, least(len(words), 5) AS width FROM tokens
    WHERE side = 'item' AND (len(words) >= 5 OR length(array_to_string(words, '')) >= 12)
), sized AS (
    SELECT * FROM sought
    UNION ALL
    SELECT * FROM tokens, (SELECT DISTINCT width FROM sought) WHERE side = 'document'
), shingles AS (
    SELECT DISTINCT side, id, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: words[i:i + width - 1])) AS shingle
    FROM sized
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE side = 'item'
), matches AS (
    SELECT d.id AS doc_id, count(*) / i.size AS containment
    FROM shingles d JOIN items i USING (shingle)
    WHERE d.side = 'document'
    GROUP BY d.id, i.id, i.size
    HAVING 5 * count(*) >= 4 * i.size
)
SELECT doc_id, count(m.containment) > 0 AS contaminated, count(m.containment) AS n_items,
       coalesce(max(m.containment), 0)::DOUBLE AS containment
FROM documents LEFT JOIN matches m USING (doc_id)
GROUP BY doc_id
