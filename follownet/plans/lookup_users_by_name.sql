-- include lookup_views
SELECT b.batch_id, p.user_id, p.screen_name, p.followers_count
FROM by_name b JOIN prof p ON p.user_id = b.user_id
