SELECT language, count(*) AS mentions, max(created_at) AS last_asked_at
FROM (SELECT unnest(languages) AS language, created_at FROM typed_questions)
GROUP BY ALL
