WITH links AS (
    SELECT question_id AS source, closed_on,
        unnest(regexp_extract_all(body, 'https://forum\.example/questions/(\d{1,18})/', 1))::BIGINT AS target
    FROM typed_questions
)
SELECT target AS question_id, count(DISTINCT source) AS linked_from,
    count(DISTINCT source) FILTER (WHERE closed_on IS NOT NULL) AS from_closed,
    NOT EXISTS (SELECT 1 FROM questions WHERE id = target) AS dead
FROM links
WHERE source <> target
GROUP BY target
