SELECT answer_id, user_id, created_at AS answered_at,
    count(*) OVER earlier AS earlier_answers,
    coalesce(sum(score) OVER earlier, 0)::BIGINT AS earlier_score,
    earlier_answers > 50 OR earlier_score > 500 AS was_prolific
FROM typed_answers
WHERE user_id IS NOT NULL AND created_at IS NOT NULL
WINDOW earlier AS (
    PARTITION BY user_id ORDER BY created_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
)
