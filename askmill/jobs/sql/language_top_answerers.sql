WITH totals AS (
    SELECT language, user_id, count(*) AS answers, coalesce(sum(score), 0)::BIGINT AS total_score
    FROM (SELECT DISTINCT question_id, unnest(languages) AS language FROM typed_questions)
    JOIN typed_answers USING (question_id)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT language, row_number() OVER (PARTITION BY language ORDER BY total_score DESC, user_id)::INTEGER AS place,
    user_id, answers, total_score
FROM totals
QUALIFY place <= 10
