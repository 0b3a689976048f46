SELECT * EXCLUDE (document)
FROM document_posts
WHERE document IS NOT NULL AND collection_name IN ('questions', 'answers')
