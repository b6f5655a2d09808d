WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT *, string_agg(word, ' ') OVER onward AS run, count(*) OVER onward = 35 AS is_whole
    FROM (SELECT row_no, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
    WINDOW onward AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT row_no, place, word, is_whole AND count(*) OVER (PARTITION BY run) > 1 AS repeated
    FROM places
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM repeats
), kept AS (
    SELECT row_no, count(*) FILTER (gone) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT gone) AS text
    FROM judged GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
