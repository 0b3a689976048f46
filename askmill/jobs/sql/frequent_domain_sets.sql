WITH baskets AS (
    SELECT DISTINCT question_id, unnest(domains) AS domain FROM typed_questions WHERE question_id IS NOT NULL
), pairs AS (
    SELECT question_id, a.domain AS domain_a, b.domain AS domain_b
    FROM baskets a JOIN baskets b USING (question_id)
    WHERE a.domain < b.domain
), contained AS (
    SELECT domain_a, domain_b, NULL::VARCHAR AS domain_c FROM pairs
    UNION ALL
    SELECT domain_a, domain_b, domain FROM pairs JOIN baskets USING (question_id) WHERE domain_b < domain
)
SELECT domain_a, domain_b, domain_c, count(*) AS questions,
    count(*) / (SELECT count(DISTINCT question_id) FROM baskets) AS support
FROM contained
GROUP BY domain_a, domain_b, domain_c
HAVING count(*) >= 3 AND count(*) * 1000 >= (SELECT count(DISTINCT question_id) FROM baskets)
