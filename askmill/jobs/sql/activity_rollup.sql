SELECT grain,
    CASE grain WHEN 'day' THEN created_on
               WHEN 'month' THEN date_trunc('month', created_on)::DATE
               WHEN 'year' THEN date_trunc('year', created_on)::DATE END AS period_start,
    count(*) FILTER (WHERE post_type = 'question') AS questions,
    count(*) FILTER (WHERE post_type = 'answer') AS answers,
    count(DISTINCT user_id) AS users,
    coalesce(sum(score), 0)::BIGINT AS total_score
FROM (SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain FROM typed_posts WHERE created_on IS NOT NULL)
GROUP BY ALL
