WITH totals AS (
    SELECT date_trunc('month', created_on)::DATE AS month, user_id, coalesce(sum(score), 0)::BIGINT AS total_score
    FROM typed_posts
    WHERE created_on IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_score DESC, user_id)::INTEGER AS place FROM totals
)
SELECT this.month, this.place, this.user_id, this.total_score, earlier.place AS previous_place
FROM ranked this
LEFT JOIN ranked earlier ON earlier.user_id = this.user_id AND earlier.month = this.month - INTERVAL 1 MONTH
WHERE this.place <= 10
