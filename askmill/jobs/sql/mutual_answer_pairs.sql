WITH helped AS (
    SELECT answerer_id, asker_id, count(DISTINCT question_id) AS times
    FROM question_answer_join
    GROUP BY ALL
    HAVING times >= 2
)
SELECT a.answerer_id AS user_a, b.answerer_id AS user_b, a.times AS a_helped_b, b.times AS b_helped_a
FROM helped a JOIN helped b ON a.asker_id = b.answerer_id AND b.asker_id = a.answerer_id
WHERE a.answerer_id < b.answerer_id
