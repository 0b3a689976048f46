WITH fields (collection_name, field_name, raw, typed) AS (
    SELECT 'questions', 'id', list(id::VARCHAR), count(id) FROM questions UNION ALL
    SELECT 'questions', 'score', list(score::VARCHAR), count(score) FROM questions UNION ALL
    SELECT 'questions', 'title', list(title), count(nullif(title, 'NA')) FROM questions UNION ALL
    SELECT 'questions', 'body', list(body), count(nullif(body, 'NA')) FROM questions UNION ALL
    SELECT 'questions', 'owneruserid', list(owneruserid), (SELECT count(user_id) FROM typed_questions)
    FROM questions UNION ALL
    SELECT 'questions', 'creationdate', list(creationdate), (SELECT count(created_on) FROM typed_questions)
    FROM questions UNION ALL
    SELECT 'questions', 'closeddate', list(closeddate), (SELECT count(closed_on) FROM typed_questions)
    FROM questions UNION ALL
    SELECT 'answers', 'id', list(id::VARCHAR), count(id) FROM answers UNION ALL
    SELECT 'answers', 'parentid', list(parentid::VARCHAR), count(parentid) FROM answers UNION ALL
    SELECT 'answers', 'score', list(score::VARCHAR), count(score) FROM answers UNION ALL
    SELECT 'answers', 'owneruserid', list(owneruserid), (SELECT count(user_id) FROM typed_answers)
    FROM answers UNION ALL
    SELECT 'answers', 'creationdate', list(creationdate), (SELECT count(created_on) FROM typed_answers)
    FROM answers
)
SELECT collection_name, field_name,
    coalesce(len(raw), 0) AS total,
    coalesce(len(list_filter(raw, lambda text: text IS NULL)), 0) AS "nulls",
    coalesce(len(list_filter(raw, lambda text: text = 'NA')), 0) AS na_values,
    total - "nulls" - na_values - typed AS unreadable
FROM fields
