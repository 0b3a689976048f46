SELECT
    id AS answer_id,
    parentid AS question_id,
    CASE WHEN regexp_full_match(owneruserid, '[\s\v]*[+-]?\d+[\s\v]*')
        THEN TRY_CAST(owneruserid AS INTEGER) END AS user_id,
    CASE WHEN regexp_full_match(creationdate, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND creationdate > '0001'
        THEN try_strptime(creationdate, '%Y-%m-%dT%H:%M:%SZ') END AS created_at,
    created_at::DATE AS created_on,
    score
FROM answers
