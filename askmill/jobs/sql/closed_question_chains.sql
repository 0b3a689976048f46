-- Chains are traced backwards from their ends, so those that enter a loop are never reached.
WITH RECURSIVE pointers AS (
    SELECT question_id,
        min(TRY_CAST(regexp_extract(body, 'https://forum\.example/questions/(\d{1,18})/', 1) AS BIGINT)) AS next_id
    FROM typed_questions
    WHERE question_id IS NOT NULL AND closed_on IS NOT NULL
    GROUP BY ALL
    HAVING next_id IS NOT NULL
), ends AS (
    SELECT question_id, next_id AS final_id, 1 AS hops
    FROM pointers
    WHERE next_id NOT IN (SELECT question_id FROM pointers)
    UNION ALL
    SELECT pointers.question_id, final_id, hops + 1 FROM pointers JOIN ends ON next_id = ends.question_id
)
SELECT question_id, next_id, final_id, hops,
    CASE WHEN final_id IS NULL THEN 'loop'
         WHEN final_id IN (SELECT id FROM questions) THEN 'resolved'
         ELSE 'missing' END AS status
FROM pointers LEFT JOIN ends USING (question_id)
