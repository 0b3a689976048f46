WITH days AS (
    SELECT user_id, created_on AS day,
        sum(count(*)) OVER so_far AS answer_count,
        sum(coalesce(sum(score), 0)) OVER so_far AS points,
        count(asked) AS same_day
    FROM typed_answers
    LEFT JOIN (SELECT DISTINCT question_id, created_on, true AS asked FROM typed_questions)
        USING (question_id, created_on)
    WHERE user_id IS NOT NULL AND created_on IS NOT NULL
    GROUP BY user_id, created_on
    WINDOW so_far AS (PARTITION BY user_id ORDER BY created_on)
)
SELECT user_id,
    min(day) FILTER (WHERE answer_count > 50) AS count_day,
    min(day) FILTER (WHERE points > 500) AS score_day,
    min(day) FILTER (WHERE same_day > 5) AS burst_day
FROM days
GROUP BY ALL
HAVING coalesce(count_day, score_day, burst_day) IS NOT NULL
