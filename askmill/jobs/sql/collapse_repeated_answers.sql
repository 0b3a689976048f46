SELECT *, if(id IS NULL, 1, count(*) OVER (PARTITION BY id)) AS versions
FROM (SELECT id, owneruserid, creationdate, parentid, score, count(*) AS copies FROM answers GROUP BY ALL)
