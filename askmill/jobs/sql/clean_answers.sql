SELECT answer_id, question_id, user_id, created_on, score FROM typed_answers
