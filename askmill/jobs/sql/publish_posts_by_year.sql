SELECT post_type, year(created_on)::INTEGER AS year, count(*) AS posts, count(DISTINCT user_id) AS users,
    sum(score)::BIGINT AS total_score, min(created_on) AS first_day, max(created_on) AS last_day
FROM typed_posts
GROUP BY ALL
