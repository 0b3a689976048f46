SELECT question_id, 'language' AS kind, generate_subscripts(languages, 1)::INTEGER AS ordinal,
    unnest(languages) AS "matched"
FROM typed_questions
UNION ALL
SELECT question_id, 'domain', generate_subscripts(domains, 1)::INTEGER, unnest(domains) FROM typed_questions
