SELECT user_id
FROM (SELECT user_id FROM prolific_answerers UNION ALL SELECT user_id FROM same_day_bursts)
WHERE user_id IS NOT NULL
ORDER BY user_id
