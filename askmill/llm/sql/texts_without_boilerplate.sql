WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, source, text, string_split(text, chr(10)) AS all_lines,
        dense_rank() OVER (ORDER BY text) AS text_id
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT row_id, text_id, source, generate_subscripts(all_lines, 1) AS place, unnest(all_lines) AS line
        FROM numbered
    )
), suspects AS MATERIALIZED (
    SELECT content FROM lines WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT [source]) >= 3 AND count(DISTINCT text_id) >= 3
), holders AS MATERIALIZED (
    SELECT DISTINCT text_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM numbered WHERE text_id IN (SELECT text_id FROM lines JOIN suspects USING (content))
), shingles AS MATERIALIZED (
    SELECT DISTINCT text_id,
        CASE WHEN n_words = 1 THEN word
            ELSE lag(word) OVER (PARTITION BY text_id ORDER BY place) || ' ' || word END AS shingle
    FROM (
        SELECT text_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
        FROM holders
    )
), sizes AS (
    SELECT text_id, count(shingle) AS n_shingles FROM shingles GROUP BY text_id
), intersections AS (
    SELECT a.text_id AS one, b.text_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM intersections JOIN sizes a ON a.text_id = one JOIN sizes b ON b.text_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached(text_id, one) AS (
    SELECT text_id, text_id FROM holders
    UNION
    SELECT text_id, other FROM reached JOIN links USING (one)
), copy_groups AS (
    SELECT text_id, min(one) AS copy_group FROM reached GROUP BY text_id
), spread AS (
    SELECT content, content IN (SELECT content FROM suspects) AND count(DISTINCT copy_group) >= 3 AS widespread
    FROM lines LEFT JOIN copy_groups USING (text_id) GROUP BY content
)
SELECT doc_id,
    CASE WHEN count(place) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT widespread), '') END AS text,
    count(place) AS n_lines, count(*) FILTER (widespread) AS removed_lines
FROM numbered LEFT JOIN lines USING (row_id) LEFT JOIN spread USING (content) GROUP BY row_id, doc_id
