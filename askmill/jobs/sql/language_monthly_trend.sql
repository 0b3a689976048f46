WITH dated AS (
    SELECT row_id, date_trunc('month', created_on)::DATE AS month, languages
    FROM typed_questions
    WHERE created_on IS NOT NULL
), counts AS (
    SELECT month, language, count(*) AS mentions, count(DISTINCT row_id) AS questions
    FROM (SELECT row_id, month, unnest(languages) AS language FROM dated)
    GROUP BY ALL
)
SELECT this.*,
    this.questions / (SELECT count(*) FROM dated WHERE dated.month = this.month) AS share,
    coalesce(earlier.questions, 0) AS previous_questions
FROM counts this
LEFT JOIN counts earlier ON earlier.language = this.language AND earlier.month = this.month - INTERVAL 1 MONTH
