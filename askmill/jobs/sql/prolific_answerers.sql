SELECT user_id, count(*) AS answers, sum(score)::BIGINT AS total_score
FROM typed_answers
GROUP BY ALL
HAVING count(*) > 50 OR total_score > 500
ORDER BY user_id NULLS FIRST
