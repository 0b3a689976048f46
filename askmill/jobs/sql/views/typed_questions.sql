SELECT
    row_number() OVER () AS row_id,
    id AS question_id,
    CASE WHEN regexp_full_match(owneruserid, '[\s\v]*[+-]?\d+[\s\v]*')
        THEN TRY_CAST(owneruserid AS INTEGER) END AS user_id,
    CASE WHEN regexp_full_match(creationdate, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND creationdate > '0001'
        THEN try_strptime(creationdate, '%Y-%m-%dT%H:%M:%SZ') END AS created_at,
    CASE WHEN regexp_full_match(closeddate, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND closeddate > '0001'
        THEN try_strptime(closeddate, '%Y-%m-%dT%H:%M:%SZ') END AS closed_at,
    created_at::DATE AS created_on,
    closed_at::DATE AS closed_on,
    score,
    title,
    body,
    regexp_extract_all(coalesce(body, ''), 'Java|Python|C\+\+|C#|Go|Ruby|Javascript|PHP|HTML|CSS|SQL') AS languages,
    regexp_extract_all(coalesce(body, ''), 'https?://([^/\n]*)/', 1) AS domains
FROM questions
