SELECT id, nullif(owneruserid, '') AS owneruserid, nullif(creationdate, '') AS creationdate,
    nullif(closeddate, '') AS closeddate, score, nullif(title, '') AS title, nullif(body, '') AS body
FROM questions
