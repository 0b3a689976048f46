WITH states AS (
    SELECT DISTINCT change_id, id, changed_at, score,
        if(change_kind = 'delete', 'deleted', coalesce(score::VARCHAR, 'unscored')) AS state
    FROM answer_changes
    WHERE id IS NOT NULL
), starts AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY change_id)
)
SELECT change_id, id AS answer_id, score, make_timestamp(epoch_us(changed_at)) AS valid_from,
    lead(valid_from) OVER (PARTITION BY id ORDER BY change_id) AS valid_to
FROM starts
QUALIFY state <> 'deleted'
