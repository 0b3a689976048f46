SELECT score, created_on, user_id FROM typed_posts
