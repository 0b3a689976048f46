SELECT question_id, min(q.created_on) AS created_on, max(score) AS score,
    ((SELECT max(created_on) FROM typed_questions) - min(q.created_on))::INTEGER AS age_days
FROM typed_questions q ANTI JOIN answers ON parentid = question_id
WHERE question_id IS NOT NULL
GROUP BY question_id
HAVING count(closed_on) = 0
