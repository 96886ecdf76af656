WITH document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT row_number() OVER () AS item, item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS width
    FROM benchmark
), item_windows AS (
    SELECT item, item_id, width, start, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM item_words, unnest(range(1, len(words) - width + 2)) AS starts(start)
    WHERE len(words) > 0
), document_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM document_words, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, item, item_id, width, d.start, d.start - i.start AS shift,
        d.start - row_number() OVER (PARTITION BY doc_id, item, d.start - i.start ORDER BY d.start) AS run
    FROM document_windows d JOIN item_windows i USING (phrase)
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits, unnest(range(start, start + width)) AS positions(word)
    GROUP BY doc_id
), longest AS (
    SELECT doc_id, max(words) AS longest_match
    FROM (SELECT doc_id, count(*) + width - 1 AS words FROM hits GROUP BY doc_id, item, width, shift, run)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated,
    coalesce(longest_match, 0) AS longest_match
FROM document_words LEFT JOIN covered USING (doc_id) LEFT JOIN longest USING (doc_id)
