WITH found AS (
    SELECT row_id, unnest(regexp_extract_all(body, '[Hh][Tt][Tt][Pp][Ss]?://([^ \t\r\n/?#''"<>()]*)', 1)) AS run
    FROM typed_questions
), tidied AS (
    SELECT row_id,
        regexp_replace(regexp_replace(run, '^.*@', ''), ':.*', '') AS bare,
        translate(bare, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_replace(rtrim(lowered, '.'), '^www\.', '') AS host
    FROM found
)
SELECT host, count(*) AS links, count(DISTINCT row_id) AS questions
FROM tidied
WHERE host <> ''
GROUP BY ALL
ORDER BY links DESC, host
