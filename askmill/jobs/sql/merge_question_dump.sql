WITH winners AS (
    SELECT id, owneruserid, creationdate, closeddate, score, title, body
    FROM dump_records
    WHERE accepted AND collection_name = 'questions' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, record_number DESC) = 1
)
SELECT *, if(id IN (SELECT id FROM questions), 'updated', 'inserted') AS origin FROM winners
UNION ALL
SELECT *, 'kept' FROM questions ANTI JOIN winners USING (id)
