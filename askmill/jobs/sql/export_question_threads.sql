WITH threads AS (
    SELECT id AS question_id, min(title) AS title FROM questions WHERE id IS NOT NULL GROUP BY ALL
), paged AS (
    SELECT question_id, title, answers.*,
        (row_number() OVER (PARTITION BY question_id ORDER BY id NULLS LAST, score NULLS LAST) - 1) // 100 AS skipped
    FROM threads LEFT JOIN answers ON parentid = question_id
)
SELECT question_id, (skipped + 1)::INTEGER AS page, title, count(parentid)::INTEGER AS answers,
    min(id) AS first_answer_id, max(id) AS last_answer_id, sum(score)::BIGINT AS total_score
FROM paged
GROUP BY ALL
