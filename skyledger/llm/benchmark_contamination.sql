WITH split AS (
    SELECT doc_id, item_id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT coalesce(item_id::VARCHAR, '') AS item_id, text FROM benchmark
    )
), placed AS (
    SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed
), windows AS (
    SELECT item_id, ahead AS passage FROM runs WHERE item_id IS NOT NULL AND place <= greatest(n_words - 9, 1)
), passages AS (
    SELECT text_no, place, ahead[:width] AS passage
    FROM runs JOIN (SELECT DISTINCT len(passage) AS width FROM windows) ON width <= len(ahead)
    WHERE item_id IS NULL
), hits AS (
    SELECT text_no, item_id AS found, unnest(range(place, place + len(passage))) AS hit
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT found) AS n_items,
    sha256(coalesce(string_agg(DISTINCT found, ',' ORDER BY found), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM split LEFT JOIN hits USING (text_no)
WHERE item_id IS NULL
GROUP BY text_no, doc_id, len(words)
