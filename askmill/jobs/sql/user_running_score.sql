SELECT user_id, day, coalesce(total_score, 0) AS day_score,
    sum(day_score) OVER (PARTITION BY user_id ORDER BY day)::BIGINT AS running_score,
    sum(day_score) OVER (PARTITION BY user_id ORDER BY day RANGE INTERVAL 29 DAYS PRECEDING)::BIGINT AS score_30_days
FROM daily_user_score
WHERE user_id IS NOT NULL
