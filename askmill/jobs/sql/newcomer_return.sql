WITH debuts AS (
    SELECT * FROM typed_questions
    WHERE question_id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at, question_id, closed_on NULLS LAST) = 1
), judged AS (
    SELECT year(created_on)::INTEGER AS year,
        CASE WHEN closed_on IS NOT NULL THEN 'closed'
             WHEN EXISTS (
                SELECT 1 FROM typed_answers a
                WHERE a.question_id = d.question_id AND a.user_id IS DISTINCT FROM d.user_id
                    AND a.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOURS
             ) THEN 'answered'
             ELSE 'ignored' END AS reception,
        EXISTS (
            SELECT 1 FROM typed_posts p WHERE p.user_id = d.user_id AND p.created_on - d.created_on BETWEEN 1 AND 90
        ) AS came_back
    FROM debuts d
    WHERE created_on + 90 <= (SELECT max(created_on) FROM typed_questions)
)
SELECT year, reception, count(*) AS askers, count(*) FILTER (WHERE came_back) AS returned,
    avg(came_back::INTEGER) AS return_share
FROM judged
GROUP BY ALL
