-- Each step keeps the edges between users who still have five neighbours. It ends when a step drops none.
WITH RECURSIVE edges AS (
    SELECT asker AS user_id, answerer AS other FROM help_links UNION SELECT answerer, asker FROM help_links
), peeled AS (
    SELECT user_id, other, false AS settled FROM edges
    UNION ALL
    SELECT user_id, other, bool_and(stays) OVER ()
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY other)) >= 5 AS stays
        FROM peeled
        WHERE NOT settled
    )
    QUALIFY stays
)
SELECT user_id, count(*) AS core_neighbours,
    (SELECT count(*) FROM edges WHERE edges.user_id = peeled.user_id) AS neighbours
FROM peeled
WHERE settled
GROUP BY user_id
