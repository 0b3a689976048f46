SELECT user_id, created_on AS day, sum(score)::BIGINT AS total_score
FROM typed_posts
WHERE created_on IS NOT NULL
GROUP BY ALL
ORDER BY day, user_id NULLS FIRST
