WITH judged AS (
    SELECT *, collection_name IN ('questions', 'answers') AS known FROM document_posts
)
SELECT doc_id, rtrim(collection_name, 's') AS outcome, id AS post_id,
    CASE WHEN regexp_full_match(owneruserid, '[\s\v]*[+-]?\d+[\s\v]*')
        THEN TRY_CAST(owneruserid AS INTEGER) END AS user_id,
    CASE WHEN regexp_full_match(creationdate, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND creationdate > '0001'
        THEN try_strptime(creationdate, '%Y-%m-%dT%H:%M:%SZ')::DATE END AS created_on,
    score
FROM judged
WHERE known AND document IS NOT NULL
UNION ALL
SELECT doc_id, if(known, 'broken', 'unknown_collection'), NULL, NULL, NULL, NULL
FROM judged
WHERE NOT known OR document IS NULL
