SELECT DISTINCT q.user_id AS asker, a.user_id AS answerer
FROM typed_questions q JOIN typed_answers a USING (question_id)
WHERE q.user_id <> a.user_id
