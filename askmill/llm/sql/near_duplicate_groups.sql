WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), tokens AS (
    SELECT row_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM numbered
), shingles AS (
    SELECT DISTINCT row_id,
        CASE WHEN n_words = 1 THEN word ELSE lag(word) OVER (PARTITION BY row_id ORDER BY place) || ' ' || word END AS shingle
    FROM tokens
), sizes AS (
    SELECT row_id, doc_id, count(shingle) AS n_shingles FROM numbered LEFT JOIN shingles USING (row_id) GROUP BY ALL
), intersections AS (
    SELECT a.row_id AS one, b.row_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM intersections JOIN sizes a ON a.row_id = one JOIN sizes b ON b.row_id = other
    WHERE a.doc_id <> b.doc_id AND 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
), components AS (
    SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sizes LEFT JOIN components USING (doc_id)
