WITH marked AS (
    SELECT *, coalesce(created_at > lag(created_at) OVER in_order + INTERVAL 30 MINUTES, true) AS opens
    FROM typed_answers
    WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY created_at)
), placed AS (
    SELECT *, max(created_at) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY created_at) AS first_at
    FROM marked
)
SELECT user_id, first_at, max(created_at) AS last_at, count(*) AS answers,
    coalesce(sum(score), 0)::BIGINT AS total_score
FROM placed
GROUP BY ALL
