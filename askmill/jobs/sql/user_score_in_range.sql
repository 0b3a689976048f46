SELECT user_id, sum(score)::BIGINT AS total_score
FROM typed_questions
WHERE created_on BETWEEN DATE '2008-01-01' AND DATE '2009-01-01'
GROUP BY ALL
ORDER BY user_id NULLS FIRST
