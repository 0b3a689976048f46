WITH members AS (
    SELECT user_id, date_trunc('month', min(day))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM daily_user_score
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT cohort_month, date_diff('month', cohort_month, day)::INTEGER AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_users, count(DISTINCT user_id) / cohort_users AS retention
FROM members JOIN daily_user_score USING (user_id)
GROUP BY cohort_month, months_since, cohort_users
