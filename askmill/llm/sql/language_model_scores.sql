WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), tokens AS (
    SELECT row_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM numbered
), histories AS (
    SELECT row_id, place, word, lag(word) OVER in_text || ' ' || word AS pair, lag(word, 2) OVER in_text AS third
    FROM tokens WINDOW in_text AS (PARTITION BY row_id ORDER BY place)
), ngrams AS (
    SELECT row_id, place, unnest([1, 2, 3]) AS size, unnest([word, pair, third || ' ' || pair]) AS ngram FROM histories
), counted AS (
    SELECT row_id, place, size,
        count(*) OVER (PARTITION BY ngram) - count(*) OVER (PARTITION BY ngram, row_id) AS elsewhere,
        count(*) OVER (PARTITION BY size) - count(*) OVER (PARTITION BY size, row_id) AS all_elsewhere
    FROM ngrams WHERE ngram IS NOT NULL
), in_context AS (
    SELECT own.*, greatest(coalesce(history.elsewhere, own.all_elsewhere), 1) AS context
    FROM counted own LEFT JOIN counted history
        ON history.row_id = own.row_id AND history.place = own.place - 1 AND history.size = own.size - 1
), scored AS (
    SELECT row_id, place, max(size) - coalesce(max(size) FILTER (elsewhere > 0), 0) AS steps,
        coalesce(arg_max(elsewhere / context, size) FILTER (elsewhere > 0), 1 / arg_min(context, size)) AS frequency
    FROM in_context GROUP BY row_id, place
)
SELECT doc_id, count(place) AS n_words, coalesce(sum(steps), 0)::BIGINT AS backoffs,
    coalesce(sum(log10(frequency) + steps * log10(0.4)), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM numbered LEFT JOIN scored USING (row_id) GROUP BY row_id, doc_id
