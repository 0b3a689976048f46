SELECT user_id, created_on AS day, count(*) AS posts, sum(score)::BIGINT AS total_score
FROM typed_posts
WHERE created_on IS NOT NULL
GROUP BY ALL
