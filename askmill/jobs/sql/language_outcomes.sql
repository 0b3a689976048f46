WITH named AS (
    SELECT DISTINCT question_id, unnest(languages) AS language FROM typed_questions WHERE question_id IS NOT NULL
), judged AS (
    SELECT language,
        (SELECT count(DISTINCT id) FROM answers WHERE parentid = question_id) AS answer_count,
        question_id IN (SELECT question_id FROM typed_questions WHERE closed_on IS NOT NULL) AS is_closed
    FROM named
)
SELECT language, count(*) AS questions, count(*) FILTER (WHERE answer_count > 0) AS answered,
    count(*) FILTER (WHERE answer_count > 5) AS well_answered, count(*) FILTER (WHERE is_closed) AS closed,
    avg(answer_count) AS mean_answers
FROM judged
GROUP BY ALL
