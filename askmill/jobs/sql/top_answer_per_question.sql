WITH candidates AS (
    SELECT * FROM typed_answers
    WHERE answer_id IS NOT NULL AND score IS NOT NULL AND question_id IN (SELECT id FROM questions)
    QUALIFY row_number() OVER (PARTITION BY question_id, answer_id ORDER BY score DESC, user_id NULLS LAST) = 1
)
SELECT question_id, answer_id, user_id, score, score::BIGINT - lead(score) OVER ranking AS margin
FROM candidates
WINDOW ranking AS (PARTITION BY question_id ORDER BY score DESC, answer_id)
QUALIFY row_number() OVER ranking = 1
