WITH asked AS (
    SELECT question_id, min(created_at) AS asked_at
    FROM typed_questions
    WHERE question_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
)
SELECT asked.question_id, asked_at, min(created_at) AS first_answer_at,
    date_diff('second', asked_at, first_answer_at) AS delay_seconds
FROM asked LEFT JOIN typed_answers a ON a.question_id = asked.question_id AND created_at >= asked_at
GROUP BY asked.question_id, asked_at
