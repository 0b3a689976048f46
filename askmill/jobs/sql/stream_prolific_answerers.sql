SELECT user_id, count(*) AS answers, sum(score)::BIGINT AS total_score
FROM changed_answers
GROUP BY ALL
HAVING count(*) > 50 OR total_score > 500
