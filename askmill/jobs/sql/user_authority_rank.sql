WITH RECURSIVE linked AS (
    SELECT user_id, sum(asks) AS outgoing, sum(1 - asks)::BIGINT AS askers_helped, count(*) OVER () AS everyone
    FROM (SELECT asker AS user_id, 1 AS asks FROM help_links UNION ALL SELECT answerer, 0 FROM help_links)
    GROUP BY user_id
), ranks AS (
    SELECT 0 AS step, user_id, outgoing, 1 / everyone AS authority FROM linked
    UNION ALL
    SELECT step + 1, user_id, outgoing,
        0.15::DOUBLE / everyone + 0.85::DOUBLE * (coalesce(received, 0) + stranded / everyone)
    FROM (SELECT step, user_id, sum(if(outgoing = 0, authority, 0)) OVER () AS stranded FROM ranks WHERE step < 20)
    JOIN linked USING (user_id)
    LEFT JOIN (
        SELECT answerer AS user_id, sum(authority / outgoing) AS received
        FROM ranks JOIN help_links ON asker = ranks.user_id
        GROUP BY answerer
    ) USING (user_id)
)
SELECT user_id, authority, askers_helped FROM ranks JOIN linked USING (user_id) WHERE step = 20
