SELECT id, owneruserid, creationdate, parentid, score FROM changed_answers
