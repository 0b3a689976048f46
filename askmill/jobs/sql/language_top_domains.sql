SELECT language, row_number() OVER (PARTITION BY language ORDER BY count(*) DESC, domain)::INTEGER AS place,
    domain, count(*) AS links
FROM (
    SELECT language, unnest(domains) AS domain
    FROM (SELECT unnest(list_distinct(languages)) AS language, domains FROM typed_questions)
)
GROUP BY language, domain
QUALIFY place <= 5
