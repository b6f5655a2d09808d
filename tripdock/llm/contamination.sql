WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, text, false AS is_item FROM documents
        UNION ALL SELECT item_id, text, true FROM benchmark
    )
), places AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (
        SELECT row_no, id, is_item, unnest(range(len(words))) AS place, unnest(words) AS word
        FROM texts
    )
), item_windows AS (
    SELECT id::VARCHAR AS item_id, run FROM places WHERE is_item AND (len(run) = 13 OR place = 0)
), document_windows AS (
    SELECT row_no, place, run[:width] AS run
    FROM places JOIN (SELECT DISTINCT len(run) AS width FROM item_windows) ON width <= len(run)
    WHERE NOT is_item
), hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT row_no, item_id, unnest(range(place, place + len(run))) AS word
        FROM document_windows JOIN item_windows USING (run)
    )
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
