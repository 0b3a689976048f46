SELECT item, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(body, '[A-Za-z]+')) AS item FROM questions)
WHERE item LIKE '%Error' OR item LIKE '%Exception'
GROUP BY ALL
