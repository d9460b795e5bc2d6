WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(
        nullif(regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+'), []), ['']
    ) AS words
    FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
sets AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS ngram
    FROM words
    QUALIFY place = 1 OR place + 4 <= n
),
ngrams AS (
    SELECT doc_id, ngram, count(*) OVER (PARTITION BY doc_id) AS size FROM sets
),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM ngrams AS a JOIN ngrams AS b ON a.ngram = b.ngram AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other
)
SELECT
    doc_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links,
    min(other) AS class_id,
    min(other) = doc_id AS kept
FROM reach
GROUP BY doc_id
