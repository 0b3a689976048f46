SELECT answerer_id AS user_id, question_id, count(*) AS answers FROM same_day_join GROUP BY ALL HAVING count(*) > 5
