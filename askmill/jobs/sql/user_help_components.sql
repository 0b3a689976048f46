WITH RECURSIVE neighbours AS (
    SELECT asker AS user_id, answerer AS other FROM help_links UNION SELECT answerer, asker FROM help_links
), labels (user_id, component_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM typed_posts WHERE user_id IS NOT NULL
    UNION ALL
    SELECT other, min(changed.component_id)
    FROM labels changed
    JOIN neighbours USING (user_id)
    JOIN recurring.labels known ON known.user_id = other AND changed.component_id < known.component_id
    GROUP BY other
)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
