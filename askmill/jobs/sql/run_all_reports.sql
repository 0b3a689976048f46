SELECT report, row_count, coalesce(total, 0)::BIGINT AS total
FROM (
    SELECT 'language_mentions', count(*), sum(mentions) FROM language_mentions UNION ALL
    SELECT 'top_domains', count(*), sum(links) FROM top_domains UNION ALL
    SELECT 'daily_user_score', count(*), sum(total_score) FROM daily_user_score UNION ALL
    SELECT 'user_score_lookup', count(*), sum(total_score) FROM user_score_lookup UNION ALL
    SELECT 'well_answered_count', count(*), sum(questions) FROM well_answered_count UNION ALL
    SELECT 'active_users', count(*), sum(user_id) FROM active_users
) AS reports (report, row_count, total)
