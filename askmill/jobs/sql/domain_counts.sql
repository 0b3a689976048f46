SELECT domain, count(*) AS links
FROM (SELECT unnest(domains) AS domain FROM typed_questions)
GROUP BY ALL
ORDER BY links DESC, domain
