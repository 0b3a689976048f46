SELECT question_id, answer_id, q.user_id AS asker_id, a.user_id AS answerer_id,
    q.created_on AS asked_on, a.created_on AS answered_on
FROM typed_questions q JOIN typed_answers a USING (question_id)
