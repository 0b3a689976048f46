-- After a closing sign, "no word boundary" means that no letter, digit or underscore follows.
SELECT language, count(*) AS mentions, count(DISTINCT row_id) AS questions
FROM (
    SELECT row_id, unnest(regexp_extract_all(
        body, '\b(?:(?:Java|Python|Go|Ruby|Javascript|PHP|HTML|CSS|SQL)\b|(?:C\+\+|C#)\B)')) AS language
    FROM typed_questions
)
GROUP BY ALL
