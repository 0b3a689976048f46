SELECT question_id, user_id, created_on, closed_on, score, title, body FROM typed_questions
