SELECT collection_name, id, parentid, owneruserid, creationdate, closeddate, score, title, body
FROM dump_records
WHERE accepted
