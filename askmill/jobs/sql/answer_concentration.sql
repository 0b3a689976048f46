WITH per_user AS (
    SELECT date_trunc('month', created_on)::DATE AS month, user_id, count(*) AS given
    FROM typed_answers
    WHERE user_id IS NOT NULL AND created_on IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER busiest AS place,
        2 * sum(given) OVER busiest >= sum(given) OVER (PARTITION BY month) AS has_half
    FROM per_user
    WINDOW busiest AS (PARTITION BY month ORDER BY given DESC, user_id)
)
SELECT month, sum(given)::BIGINT AS answers, count(*) AS answerers, min(place) FILTER (WHERE has_half) AS half_from,
    ((count(*) + 1) * sum(given) - 2 * sum(place * given)) / (count(*) * sum(given)) AS gini
FROM ranked
GROUP BY month
