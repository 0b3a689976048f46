SELECT parentid AS question_id, count(DISTINCT id) AS answers
FROM answers
WHERE parentid IN (SELECT id FROM questions)
GROUP BY ALL
HAVING count(DISTINCT id) > 5
