WITH parsed AS (
    SELECT doc_id, collection_name,
        CASE WHEN json_valid(doc_json) AND regexp_matches(doc_json, '^\s*\{') THEN doc_json END AS document
    FROM post_documents
)
SELECT
    *,
    CASE WHEN json_type(document, '$.Id') LIKE '%BIGINT' THEN TRY_CAST(document ->> '$.Id' AS BIGINT) END AS id,
    CASE WHEN json_type(document, '$.ParentId') LIKE '%BIGINT'
        THEN TRY_CAST(document ->> '$.ParentId' AS BIGINT) END AS parentid,
    document ->> '$.OwnerUserId' AS owneruserid,
    document ->> '$.CreationDate' AS creationdate,
    document ->> '$.ClosedDate' AS closeddate,
    CASE WHEN json_type(document, '$.Score') LIKE '%BIGINT'
        THEN TRY_CAST(document ->> '$.Score' AS INTEGER) END AS score,
    document ->> '$.Title' AS title,
    document ->> '$.Body' AS body
FROM parsed
