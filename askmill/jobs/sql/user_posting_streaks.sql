WITH days AS (
    SELECT user_id, day, lag(day) OVER (PARTITION BY user_id ORDER BY day) IS DISTINCT FROM day - 1 AS opens
    FROM daily_user_score
    WHERE user_id IS NOT NULL
), runs AS (
    SELECT user_id, count(*)::INTEGER AS longest_days, start_day, max(day) AS end_day
    FROM (SELECT *, max(day) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY day) AS start_day FROM days)
    GROUP BY ALL
)
SELECT user_id, count(*) OVER (PARTITION BY user_id) AS streaks, longest_days, start_day, end_day
FROM runs
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY longest_days DESC, start_day) = 1
