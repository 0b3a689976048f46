SELECT user_id,
    count(*) FILTER (WHERE post_type = 'question') AS questions,
    count(*) FILTER (WHERE post_type = 'answer') AS answers,
    coalesce(sum(score) FILTER (WHERE post_type = 'question'), 0)::BIGINT AS question_score,
    coalesce(sum(score) FILTER (WHERE post_type = 'answer'), 0)::BIGINT AS answer_score,
    min(created_on) AS first_day, max(created_on) AS last_day, count(DISTINCT created_on) AS active_days
FROM typed_posts
WHERE user_id IS NOT NULL
GROUP BY ALL
