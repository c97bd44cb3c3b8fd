WITH texts AS (
    SELECT is_item, id,
        regexp_extract_all(
            translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        row_number() OVER () AS text_no
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), following AS (
    SELECT *,
        list(word) OVER (PARTITION BY text_no ORDER BY start
            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT is_item, id, text_no, len(words) AS n_words,
            unnest(words) AS word, generate_subscripts(words, 1) AS start
        FROM texts
    )
), item_windows AS (
    SELECT DISTINCT id AS item_id, ahead AS phrase, len(ahead) AS width
    FROM following
    WHERE is_item AND len(ahead) = least(n_words, 10)
), hits AS (
    SELECT id, item_id, unnest(range(start, start + width)) AS place
    FROM (
        SELECT id, start, ahead[1:width] AS phrase
        FROM following, (SELECT DISTINCT width FROM item_windows)
        WHERE NOT is_item
    )
    JOIN item_windows USING (phrase)
)
SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
        AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (id)
GROUP BY id, n_words
