-- include crawl_views
SELECT user_id, followers_count FROM prof WHERE followers_count <= 1000
