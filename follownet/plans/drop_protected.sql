-- include crawl_views
SELECT user_id, screen_name FROM prof WHERE NOT is_protected
