WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS text_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
lengths AS (
    SELECT DISTINCT least(len(words), 10) AS length FROM texts WHERE is_item AND len(words) > 0
),
words AS (
    SELECT
        is_item, id, text_no, length, len(words) AS n,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts JOIN lengths ON NOT is_item OR length = least(len(words), 10)
),
runs AS (
    SELECT is_item, id, place, place + length AS after, string_agg(word, ' ') OVER (
        PARTITION BY text_no, length ORDER BY place
        ROWS BETWEEN CURRENT ROW AND length - 1 FOLLOWING
    ) AS phrase
    FROM words
    QUALIFY place + length - 1 <= n
),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.after)) AS hit
    FROM runs AS doc JOIN runs AS item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT
    id AS doc_id,
    any_value(len(words)) AS n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
