WITH links AS (
    SELECT unnest(domains) AS domain, time_bucket(INTERVAL 7 DAYS, created_at, TIMESTAMP '1970-01-01') AS week
    FROM typed_questions
    WHERE created_at IS NOT NULL
)
SELECT week - to_days(back) AS window_start, week + to_days(28 - back) AS window_end, domain, count(*) AS links
FROM (SELECT *, unnest([0, 7, 14, 21]) AS back FROM links)
GROUP BY ALL
