WITH months AS (
    SELECT date_trunc('month', created_on)::DATE AS month, count(*) AS questions, count(closed_at) AS closed,
        list_sort(list(date_diff('second', created_at, closed_at)) FILTER (WHERE closed_at >= created_at)) AS waits
    FROM typed_questions
    WHERE created_on IS NOT NULL
    GROUP BY ALL
)
SELECT month, questions, closed, closed / questions AS closed_share,
    waits[(len(waits) * 50 + 99) // 100] AS median_seconds, waits[(len(waits) * 90 + 99) // 100] AS p90_seconds
FROM months
