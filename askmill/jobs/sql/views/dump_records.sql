WITH files AS (
    SELECT file_id, collection_name, if(file_type = 'tsv', chr(9), ',') AS separator,
        list_filter(
            list_transform(
                regexp_extract_all(file_text, '(?:"[^"]*"|[^"\n])+\n?'),
                lambda line: regexp_replace(line, '\r?\n$', '')),
            lambda line: line <> '') AS lines
    FROM dump_files
    WHERE collection_name IN ('questions', 'answers')
), split AS (
    SELECT file_id, collection_name, record_number,
        list_transform(
            regexp_extract_all(line || separator, '("(?:[^"]|"")*"|[^' || separator || ']*)' || separator, 1),
            lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_number FROM files)
), named AS (
    SELECT record.file_id, record.collection_name, record.record_number,
        len(record.fields) = len(head.fields) AS complete,
        record.fields[list_position(head.fields, 'Id')] AS id_text,
        record.fields[list_position(head.fields, 'ParentId')] AS parent_text,
        record.fields[list_position(head.fields, 'OwnerUserId')] AS owneruserid,
        record.fields[list_position(head.fields, 'CreationDate')] AS creationdate,
        record.fields[list_position(head.fields, 'ClosedDate')] AS closeddate,
        record.fields[list_position(head.fields, 'Score')] AS score_text,
        record.fields[list_position(head.fields, 'Title')] AS title,
        record.fields[list_position(head.fields, 'Body')] AS body
    FROM split record JOIN split head ON head.file_id = record.file_id AND head.record_number = 0
    WHERE record.record_number > 0
)
SELECT
    *,
    CASE WHEN regexp_full_match(id_text, '[+-]?\d+') THEN TRY_CAST(id_text AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(parent_text, '[+-]?\d+') THEN TRY_CAST(parent_text AS BIGINT) END AS parentid,
    CASE WHEN regexp_full_match(score_text, '[+-]?\d+') THEN TRY_CAST(score_text AS INTEGER) END AS score,
    complete
        AND (id_text IS NULL OR id IS NOT NULL)
        AND (parent_text IS NULL OR parentid IS NOT NULL)
        AND (score_text IS NULL OR score IS NOT NULL) AS accepted
FROM named
