WITH winners AS (
    SELECT * FROM answer_changes
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC) = 1
)
SELECT
    *,
    CASE WHEN regexp_full_match(owneruserid, '[\s\v]*[+-]?\d+[\s\v]*')
        THEN TRY_CAST(owneruserid AS INTEGER) END AS user_id,
    CASE WHEN regexp_full_match(creationdate, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND creationdate > '0001'
        THEN try_strptime(creationdate, '%Y-%m-%dT%H:%M:%SZ')::DATE END AS created_on
FROM (
    SELECT id, owneruserid, creationdate, parentid, score FROM answers ANTI JOIN winners USING (id)
    UNION ALL
    SELECT id, owneruserid, creationdate, parentid, score FROM winners WHERE change_kind <> 'delete'
)
