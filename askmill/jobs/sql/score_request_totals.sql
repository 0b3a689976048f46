WITH requests AS (
    SELECT request_id,
        CASE WHEN regexp_full_match(owneruserid, '[\s\v]*[+-]?\d+[\s\v]*')
            THEN TRY_CAST(owneruserid AS INTEGER) END AS user_id,
        CASE WHEN regexp_full_match(start_text, '\d\d?-\d\d?-\d{4}') AND start_text NOT LIKE '%0000'
            THEN try_strptime(start_text, '%d-%m-%Y')::DATE END AS start_day,
        CASE WHEN regexp_full_match(end_text, '\d\d?-\d\d?-\d{4}') AND end_text NOT LIKE '%0000'
            THEN try_strptime(end_text, '%d-%m-%Y')::DATE END AS end_day,
        CASE WHEN start_day IS NULL OR end_day IS NULL THEN 'bad_bounds'
             WHEN user_id IS NULL THEN 'bad_user'
             ELSE 'ok' END AS status
    FROM score_requests
)
SELECT request_id, r.user_id, start_day, end_day, status,
    CASE WHEN status = 'ok' THEN count(q.user_id) END AS questions, sum(score)::BIGINT AS total_score
FROM requests r LEFT JOIN typed_questions q ON q.user_id = r.user_id AND created_on BETWEEN start_day AND end_day
GROUP BY request_id, r.user_id, start_day, end_day, status
