WITH captures AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY html) AS first_id, coalesce(nullif(url, ''), 'about:blank') AS address
    FROM pages
), records AS (
    SELECT *, payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS is_revisit FROM captures
)
SELECT page_id, payload_bytes, payload_digest, CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN first_id END AS refers_to,
    array_to_string([
        CASE WHEN unicode(letter) <= 32 OR unicode(letter) = 127 THEN printf('%%%02X', unicode(letter)) ELSE letter END
        FOR letter IN string_split(address, '')
    ], '') AS url
FROM records
