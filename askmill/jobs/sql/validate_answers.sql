SELECT answer_id, a.question_id,
    CASE WHEN answer_id IS NULL THEN 'no_id'
         WHEN a.question_id IS NULL THEN 'no_parent'
         WHEN q.question_id IS NULL THEN 'orphan'
         WHEN created_at IS NULL THEN 'bad_date'
         WHEN created_at < asked_at THEN 'before_question'
         ELSE 'ok' END AS verdict
FROM typed_answers a
LEFT JOIN (SELECT question_id, min(created_at) AS asked_at FROM typed_questions GROUP BY ALL) q
    ON q.question_id = a.question_id
