SELECT questions.id AS question_id, count(*) AS answers
FROM questions JOIN answers ON parentid = questions.id
GROUP BY ALL
HAVING count(*) > 5
ORDER BY question_id
