WITH main AS (
    SELECT user_id, year, language
    FROM (
        SELECT user_id, year(created_on)::INTEGER AS year, unnest(list_distinct(languages)) AS language
        FROM typed_questions
    )
    GROUP BY user_id, year, language
    QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, language) = 1
)
SELECT this.year, earlier.language AS from_language, this.language AS to_language, count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY this.year, earlier.language) AS share
FROM main this JOIN main earlier ON earlier.user_id = this.user_id AND earlier.year = this.year - 1
GROUP BY this.year, earlier.language, this.language
