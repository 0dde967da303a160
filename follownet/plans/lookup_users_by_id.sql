-- include lookup_views
SELECT b.batch_id, p.user_id, p.screen_name, p.followers_count, p.is_protected,
       p.status.text AS latest_status_text
FROM by_id b JOIN prof p ON p.user_id = b.user_id
