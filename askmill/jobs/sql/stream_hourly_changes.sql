WITH once AS (
    SELECT DISTINCT change_id, change_kind,
        make_timestamp(epoch_us(changed_at)) AS changed, make_timestamp(epoch_us(received_at)) AS received
    FROM answer_changes
)
SELECT date_trunc('hour', changed) AS hour_start, change_kind, count(*) AS changes,
    count(*) FILTER (WHERE received > changed + INTERVAL 1 HOUR) AS late_changes, max(received) AS last_received_at
FROM once
GROUP BY ALL
