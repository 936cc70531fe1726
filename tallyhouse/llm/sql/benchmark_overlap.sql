-- Each document's words that lie in a window of a benchmark item, and those items.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest([
        array_to_string(words[n:n + 9], ' ') FOR n IN range(1, greatest(len(words) - 8, 2))
    ]) AS phrase
    FROM worded
    WHERE doc_id IS NULL AND len(words) > 0
), phrases AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place, unnest([
        array_to_string(words[n:n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)
    ]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list(DISTINCT item_id::VARCHAR) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
        FROM phrases JOIN windows USING (size, phrase)
    )
    GROUP BY doc_id
)
SELECT
    doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
