-- include crawl_views
SELECT user_id, screen_name, name, description, followers_count, is_protected,
       status.text AS latest_status_text, status.status_id AS latest_status_id,
       status.created_at AS latest_status_at, fetched_at
FROM prof
