SELECT id AS question_id, score,
    if(length(title) > 20, title[:17] || '...', title) AS title,
    if(length(body) > 20, body[:17] || '...', body) AS body
FROM questions
ORDER BY score DESC NULLS LAST, id NULLS LAST, questions.title NULLS LAST, questions.body NULLS LAST
LIMIT 20
