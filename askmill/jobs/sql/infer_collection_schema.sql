WITH fields AS (
    SELECT collection_name, unnest(json_keys(document)) AS field_name,
        nullif(replace(lower(unnest(json_type(document, '$.*'))), 'ubigint', 'bigint'), 'null') AS kind
    FROM document_posts
)
SELECT collection_name, field_name,
    CASE WHEN bool_and(kind = 'bigint') THEN 'bigint'
         WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
         WHEN bool_and(kind = 'boolean') THEN 'boolean'
         WHEN bool_and(kind = 'object') THEN 'struct'
         WHEN bool_and(kind = 'array') THEN 'array'
         ELSE 'string' END AS field_type,
    count(kind) AS filled
FROM fields
GROUP BY ALL
