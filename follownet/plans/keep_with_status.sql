-- include crawl_views
SELECT user_id, status.text AS latest_status_text FROM prof WHERE status IS NOT NULL
