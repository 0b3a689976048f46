SELECT post_type, isodow(created_on)::INTEGER AS weekday, count(*) AS posts FROM typed_posts GROUP BY ALL
