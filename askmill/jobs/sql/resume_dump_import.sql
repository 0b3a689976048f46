WITH ledger AS (
    SELECT file_id, file_name,
        collection_name IN ('questions', 'answers') AS known,
        CASE WHEN NOT known THEN 'skipped'
             WHEN file_id = min(file_id) OVER (PARTITION BY file_name, known) THEN 'loaded'
             ELSE 'repeat' END AS status
    FROM dump_files
)
SELECT ledger.file_id, file_name, status,
    count(*) FILTER (WHERE record.accepted) AS accepted,
    count(*) FILTER (WHERE NOT record.accepted) AS rejected
FROM ledger LEFT JOIN dump_records record ON record.file_id = ledger.file_id AND status = 'loaded'
GROUP BY ALL
