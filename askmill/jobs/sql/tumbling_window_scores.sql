SELECT created_on + to_hours(hour(created_at) // 6 * 6) AS window_start,
    created_on + to_hours(hour(created_at) // 6 * 6 + 6) AS window_end,
    user_id, count(*) AS posts, sum(score)::BIGINT AS total_score
FROM typed_posts
WHERE created_at IS NOT NULL
GROUP BY ALL
