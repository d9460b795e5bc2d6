WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
windows AS (
    SELECT doc_id, place, md5_number(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    )) AS phrase
    FROM words
    QUALIFY place + 49 <= n
),
repeated AS (
    SELECT doc_id, place, true AS is_repeated
    FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
),
judged AS (
    SELECT doc_id, place, word, count(is_repeated) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW
    ) > 0 AS removed
    FROM words LEFT JOIN repeated USING (doc_id, place)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
