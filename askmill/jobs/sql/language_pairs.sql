WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY language) AS own_rows
    FROM (SELECT row_id, unnest(list_distinct(languages)) AS language FROM typed_questions)
)
SELECT a.language AS language_a, b.language AS language_b, count(*) AS questions,
    count(*) * (SELECT count(*) FROM questions) / (a.own_rows * b.own_rows) AS lift
FROM named a JOIN named b ON a.row_id = b.row_id AND a.language < b.language
GROUP BY a.language, b.language, a.own_rows, b.own_rows
