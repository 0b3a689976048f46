WITH RECURSIVE holders AS (
    SELECT row_id, body, term, term_order
    FROM typed_questions JOIN mention_terms ON term <> '' AND contains(body, term)
), wins (row_id, term, resume_at) AS (
    SELECT DISTINCT row_id, NULL::VARCHAR, 1::BIGINT FROM holders
    UNION ALL
    SELECT row_id, best.term, resume_at + best.place - 1 + length(best.term)
    FROM (
        SELECT row_id, resume_at,
            min({place: strpos(body[resume_at:], holders.term), listed: term_order, term: holders.term}) AS best
        FROM wins JOIN holders USING (row_id)
        WHERE contains(body[resume_at:], holders.term)
        GROUP BY ALL
    )
)
SELECT term, count(*) AS mentions, count(DISTINCT row_id) AS questions
FROM wins
WHERE term IS NOT NULL
GROUP BY ALL
