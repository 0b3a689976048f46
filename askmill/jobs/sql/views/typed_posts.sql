SELECT 'question' AS post_type, user_id, created_at, created_on, score FROM typed_questions
UNION ALL
SELECT 'answer', user_id, created_at, created_on, score FROM typed_answers
