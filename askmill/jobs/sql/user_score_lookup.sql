SELECT * FROM user_score_in_range WHERE user_id IN (1580, 4101, 18051, 18866, 2376109) ORDER BY user_id
