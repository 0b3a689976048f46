SELECT user_id, created_on AS day, sum(score)::BIGINT AS total_score
FROM (
    SELECT user_id, created_on, score FROM typed_questions
    UNION ALL
    SELECT user_id, created_on, score FROM changed_answers
)
WHERE created_on IS NOT NULL
GROUP BY ALL
