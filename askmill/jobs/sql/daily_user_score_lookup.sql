SELECT * FROM daily_user_score WHERE user_id IN (26, 83) ORDER BY day, user_id
