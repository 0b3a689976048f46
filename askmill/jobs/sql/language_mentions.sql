SELECT language, count(*) AS mentions
FROM (SELECT unnest(languages) AS language FROM typed_questions)
GROUP BY ALL
